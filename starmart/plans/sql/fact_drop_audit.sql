-- include: star
-- Distinct lines per source by the first reason they do not become facts.
, t AS (
  SELECT l.source_db, l.quantity, o.order_id AS has_order, dp.product_key, p.product_id AS has_product,
         ds.supplier_key, dc.customer_key, s.shipper_id AS has_shipper, s.phone, t1.time_key AS order_date_key,
         t2.time_key AS required_date_key
  FROM lines l
  LEFT JOIN ord o ON l.source_db = o.source_db AND l.order_id = o.order_id
  LEFT JOIN dim_products dp ON dp.product_id = l.product_id
  LEFT JOIN prod p ON p.source_db = l.source_db AND p.product_id = l.product_id
  LEFT JOIN dim_suppliers ds ON ds.supplier_id = CAST(p.supplier_id AS VARCHAR)
  LEFT JOIN dim_customers dc ON dc.customer_id = upper(rtrim(o.customer_id))
  LEFT JOIN shp s ON s.source_db = l.source_db AND s.shipper_id = o.ship_via
  LEFT JOIN dim_time t1 ON t1.date = o.order_date
  LEFT JOIN dim_time t2 ON t2.date = o.required_date
),
pre AS (
  SELECT *, CASE
      WHEN has_order IS NULL THEN 'no_order'
      WHEN product_key IS NULL OR has_product IS NULL THEN 'unknown_product'
      WHEN supplier_key IS NULL THEN 'unknown_supplier'
      WHEN customer_key IS NULL THEN 'unknown_customer'
      WHEN has_shipper IS NULL THEN 'unknown_shipper'
      WHEN order_date_key IS NULL THEN 'order_date_not_in_calendar'
      WHEN required_date_key IS NULL THEN 'required_date_not_in_calendar'
    END AS pre_reason
  FROM t
),
rk AS (
  SELECT *, CASE WHEN pre_reason IS NULL THEN
      count(*) FILTER (WHERE pre_reason IS NULL) OVER (PARTITION BY source_db, product_key, customer_key, order_date_key)
    END AS repeats
  FROM pre
)
SELECT source_db, coalesce(pre_reason,
         CASE WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'bad_quantity'
              WHEN phone IS NULL THEN 'no_shipper_phone'
              WHEN repeats > 1 THEN 'key_repeat' ELSE 'staged' END) AS reason,
       count(*) AS lines
FROM rk GROUP BY 1, 2
