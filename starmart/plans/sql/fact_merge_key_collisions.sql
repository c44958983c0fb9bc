-- include: star
-- Staged fact keys repeated within one source.
SELECT source_db, product_key, customer_key, order_date_key, count(*) AS staged_rows,
       count(DISTINCT order_id) AS distinct_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM staged GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
