-- include: star
-- Which sources staged each fact, with each source's order number.
SELECT product_key, customer_key, order_date_key,
       CASE WHEN order_id_oltp1 IS NOT NULL AND order_id_oltp2 IS NOT NULL THEN 'both'
            WHEN order_id_oltp1 IS NOT NULL THEN 'oltp1' ELSE 'oltp2' END AS contributed_by,
       order_id_oltp1, order_id_oltp2
FROM fact_orders
