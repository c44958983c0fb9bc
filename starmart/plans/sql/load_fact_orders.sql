-- include: star
-- Order lines of both sources through the dimensions, merged on the fact key; oltp2 wins order_id.
SELECT product_key, customer_key, supplier_key, order_date_key, required_date_key, shipped_date_key, order_id,
       unit_price, quantity, discount, total_price, shipper_company, shipper_phone
FROM fact_orders
