-- include: star
-- The fact load storing line value net of discount (discount rounded to 4 places, product rounded once).
SELECT product_key, customer_key, supplier_key, order_date_key, required_date_key, shipped_date_key, order_id,
       unit_price, quantity, discount,
       CAST(round(unit_price * CAST(quantity AS DECIMAL(10,0)) * (1 - round(CAST(discount AS DECIMAL(20,10)), 4)), 4)
            AS DECIMAL(19,4)) AS total_price,
       shipper_company, shipper_phone
FROM fact_orders
