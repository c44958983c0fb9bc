-- include: star
-- The fact load with shipped_date_key from an optional calendar lookup, taken like other non-update columns.
, g AS (
  SELECT s.* FROM staged_ship s
  WHERE s.quantity BETWEEN -32768 AND 32767 AND s.shipper_phone IS NOT NULL
    AND (SELECT count(*) FROM staged_ship x WHERE x.source_db = s.source_db AND x.product_key = s.product_key
           AND x.customer_key = s.customer_key AND x.order_date_key = s.order_date_key) = 1
),
w AS (
  SELECT product_key, customer_key, order_date_key, arg_min(shipped_key, source_db) AS shipped_key,
         count(*) AS n, bool_or(source_db = 'oltp1') AS has1
  FROM g GROUP BY 1, 2, 3
)
SELECT f.product_key, f.customer_key, f.supplier_key, f.order_date_key, f.required_date_key,
       (SELECT x.shipped_key FROM g x WHERE x.product_key = f.product_key AND x.customer_key = f.customer_key
          AND x.order_date_key = f.order_date_key ORDER BY x.source_db LIMIT 1) AS shipped_date_key,
       f.order_id, f.unit_price, f.quantity, f.discount, f.total_price, f.shipper_company, f.shipper_phone
FROM fact_orders f
