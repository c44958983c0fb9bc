-- include: star
-- Once every streamed row is processed the table equals the batch fact load.
SELECT product_key, customer_key, supplier_key, order_date_key, required_date_key, shipped_date_key, order_id,
       unit_price, quantity, discount, total_price, shipper_company, shipper_phone
FROM fact_orders
