-- Normalised customer codes with two or more raw spellings across customers and orders.
WITH codes AS (
  SELECT customer_id, 'c' AS t FROM src_customers WHERE customer_id IS NOT NULL
  UNION ALL SELECT customer_id, 'o' FROM src_orders WHERE customer_id IS NOT NULL
)
SELECT upper(rtrim(customer_id)) AS customer_key_text,
       list_sort(list_distinct(list(customer_id))) AS spellings,
       CAST(count(*) FILTER (WHERE t = 'c') AS BIGINT) AS customer_rows,
       CAST(count(*) FILTER (WHERE t = 'o') AS BIGINT) AS order_rows
FROM codes GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
