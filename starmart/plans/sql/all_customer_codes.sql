-- Distinct customer codes of customers and orders, upper-cased without trailing spaces.
SELECT DISTINCT upper(rtrim(customer_id)) AS customer_id FROM (
  SELECT customer_id FROM src_customers UNION ALL SELECT customer_id FROM src_orders
) WHERE customer_id IS NOT NULL
