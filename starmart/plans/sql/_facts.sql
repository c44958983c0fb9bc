lines AS (SELECT DISTINCT * FROM src_order_details WHERE source_db IN ('oltp1', 'oltp2')),
ord AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) AS rn
    FROM src_orders WHERE source_db IN ('oltp1', 'oltp2')
  ) WHERE rn = 1
),
prod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) AS rn
    FROM src_products WHERE source_db IN ('oltp1', 'oltp2')
  ) WHERE rn = 1
),
shp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, shipper_id ORDER BY company_name) AS rn
    FROM src_shippers WHERE source_db IN ('oltp1', 'oltp2')
  ) WHERE rn = 1
),
staged_ship AS (
  SELECT l.source_db, dp.product_key, dc.customer_key, ds.supplier_key, t1.time_key AS order_date_key,
         t2.time_key AS required_date_key, t3.time_key AS shipped_key, l.order_id, l.unit_price, l.quantity,
         l.discount, CAST(l.unit_price * l.quantity AS DECIMAL(19,4)) AS total_price,
         s.company_name AS shipper_company, s.phone AS shipper_phone
  FROM lines l
  JOIN ord o ON l.source_db = o.source_db AND l.order_id = o.order_id
  JOIN prod p ON p.source_db = l.source_db AND p.product_id = l.product_id
  JOIN dim_products dp ON dp.product_id = l.product_id
  JOIN dim_suppliers ds ON ds.supplier_id = CAST(p.supplier_id AS VARCHAR)
  JOIN dim_customers dc ON dc.customer_id = upper(rtrim(o.customer_id))
  JOIN shp s ON s.source_db = l.source_db AND s.shipper_id = o.ship_via
  JOIN dim_time t1 ON t1.date = o.order_date
  JOIN dim_time t2 ON t2.date = o.required_date
  LEFT JOIN dim_time t3 ON t3.date = o.shipped_date
),
staged AS (
  SELECT source_db, product_key, customer_key, supplier_key, order_date_key, required_date_key,
         CAST(NULL AS INTEGER) AS shipped_date_key, order_id, unit_price, quantity, discount, total_price,
         shipper_company, shipper_phone
  FROM staged_ship
),
flagged AS (
  SELECT *, CASE
      WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'bad_quantity'
      WHEN shipper_phone IS NULL THEN 'no_shipper_phone'
      WHEN count(*) OVER (PARTITION BY source_db, product_key, customer_key, order_date_key) > 1 THEN 'key_repeat'
    END AS reason
  FROM staged
),
good AS (SELECT * FROM flagged WHERE reason IS NULL),
fa AS (SELECT * FROM good WHERE source_db = 'oltp1'),
fb AS (SELECT * FROM good WHERE source_db = 'oltp2'),
fact_orders AS (
  SELECT coalesce(a.product_key, b.product_key) AS product_key,
         coalesce(a.customer_key, b.customer_key) AS customer_key,
         CASE WHEN a.product_key IS NOT NULL THEN a.supplier_key ELSE b.supplier_key END AS supplier_key,
         coalesce(a.order_date_key, b.order_date_key) AS order_date_key,
         CASE WHEN a.product_key IS NOT NULL THEN a.required_date_key ELSE b.required_date_key END AS required_date_key,
         CAST(NULL AS INTEGER) AS shipped_date_key,
         CASE WHEN b.product_key IS NOT NULL THEN b.order_id ELSE a.order_id END AS order_id,
         CASE WHEN a.product_key IS NOT NULL THEN a.unit_price ELSE b.unit_price END AS unit_price,
         CAST(CASE WHEN a.product_key IS NOT NULL THEN a.quantity ELSE b.quantity END AS SMALLINT) AS quantity,
         CASE WHEN a.product_key IS NOT NULL THEN a.discount ELSE b.discount END AS discount,
         CASE WHEN a.product_key IS NOT NULL THEN a.total_price ELSE b.total_price END AS total_price,
         CASE WHEN a.product_key IS NOT NULL THEN a.shipper_company ELSE b.shipper_company END AS shipper_company,
         CASE WHEN a.product_key IS NOT NULL THEN a.shipper_phone ELSE b.shipper_phone END AS shipper_phone,
         a.order_id AS order_id_oltp1, b.order_id AS order_id_oltp2
  FROM fa a FULL OUTER JOIN fb b
    ON a.product_key = b.product_key AND a.customer_key = b.customer_key AND a.order_date_key = b.order_date_key
)
