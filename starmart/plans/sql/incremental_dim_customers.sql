-- Customers extracted from the cutoff on, merged into the dimension built from earlier extracts.
WITH t AS (WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(rtrim(customer_id)) AS customer_id),
           row_number() OVER (PARTITION BY source_db, upper(rtrim(customer_id)) ORDER BY extracted_at DESC) AS rn
    FROM src_customers WHERE source_db IN ('oltp1', 'oltp2') AND extracted_at < TIMESTAMP '2025-01-03 00:00:00'
  ) WHERE rn = 1
),
f AS (
  SELECT *, CASE source_db WHEN 'oltp1' THEN 1 ELSE 2 END AS rnk FROM l
  WHERE length(rtrim(company_name)) <= 40
    AND coalesce(length(rtrim(contact_name)), 0) <= 30 AND coalesce(length(rtrim(contact_title)), 0) <= 30
    AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 15
    AND coalesce(length(rtrim(region)), 0) <= 15 AND coalesce(length(rtrim(postal_code)), 0) <= 10
    AND coalesce(length(rtrim(country)), 0) <= 15 AND coalesce(length(rtrim(phone)), 0) <= 24
    AND coalesce(length(rtrim(fax)), 0) <= 24
),
a AS (SELECT * FROM f WHERE rnk = 1),
b AS (SELECT * FROM f WHERE rnk = 2),
m AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
         CASE WHEN a.customer_id IS NOT NULL THEN 1 ELSE 2 END AS first_rank,
         CASE WHEN b.customer_id IS NOT NULL THEN b.company_name ELSE a.company_name END AS company_name,
         CASE WHEN a.customer_id IS NOT NULL THEN a.contact_name ELSE b.contact_name END AS contact_name,
         CASE WHEN a.customer_id IS NOT NULL THEN a.contact_title ELSE b.contact_title END AS contact_title,
         CASE WHEN a.customer_id IS NOT NULL THEN a.address ELSE b.address END AS address,
         CASE WHEN a.customer_id IS NOT NULL THEN a.city ELSE b.city END AS city,
         CASE WHEN a.customer_id IS NOT NULL THEN a.region ELSE b.region END AS region,
         CASE WHEN a.customer_id IS NOT NULL THEN a.postal_code ELSE b.postal_code END AS postal_code,
         CASE WHEN a.customer_id IS NOT NULL THEN a.country ELSE b.country END AS country,
         CASE WHEN a.customer_id IS NOT NULL THEN a.phone ELSE b.phone END AS phone,
         CASE WHEN a.customer_id IS NOT NULL THEN a.fax ELSE b.fax END AS fax
  FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY first_rank, customer_id) AS BIGINT) AS customer_key,
       customer_id, company_name, contact_name, contact_title, address, city, region, postal_code,
       country, phone, fax
FROM m
),
nl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(rtrim(customer_id)) AS customer_id),
           row_number() OVER (PARTITION BY source_db, upper(rtrim(customer_id)) ORDER BY extracted_at DESC) AS rn
    FROM src_customers WHERE source_db IN ('oltp1', 'oltp2') AND extracted_at >= TIMESTAMP '2025-01-03 00:00:00'
  ) WHERE rn = 1
),
nf AS (
  SELECT *, CASE source_db WHEN 'oltp1' THEN 1 ELSE 2 END AS rnk FROM nl
  WHERE length(rtrim(company_name)) <= 40
    AND coalesce(length(rtrim(contact_name)), 0) <= 30 AND coalesce(length(rtrim(contact_title)), 0) <= 30
    AND coalesce(length(rtrim(address)), 0) <= 60 AND coalesce(length(rtrim(city)), 0) <= 15
    AND coalesce(length(rtrim(region)), 0) <= 15 AND coalesce(length(rtrim(postal_code)), 0) <= 10
    AND coalesce(length(rtrim(country)), 0) <= 15 AND coalesce(length(rtrim(phone)), 0) <= 24
    AND coalesce(length(rtrim(fax)), 0) <= 24
),
na AS (SELECT * FROM nf WHERE rnk = 1),
nb AS (SELECT * FROM nf WHERE rnk = 2),
m AS (
  SELECT coalesce(t.customer_id, na.customer_id, nb.customer_id) AS customer_id, t.customer_key,
         CASE WHEN t.customer_id IS NOT NULL THEN 0 WHEN na.customer_id IS NOT NULL THEN 1 ELSE 2 END AS first_rank,
         CASE WHEN nb.customer_id IS NOT NULL THEN nb.company_name WHEN na.customer_id IS NOT NULL THEN na.company_name
              ELSE t.company_name END AS company_name,
         CASE WHEN t.customer_id IS NOT NULL THEN t.contact_name WHEN na.customer_id IS NOT NULL THEN na.contact_name ELSE nb.contact_name END AS contact_name,
         CASE WHEN t.customer_id IS NOT NULL THEN t.contact_title WHEN na.customer_id IS NOT NULL THEN na.contact_title ELSE nb.contact_title END AS contact_title,
         CASE WHEN t.customer_id IS NOT NULL THEN t.address WHEN na.customer_id IS NOT NULL THEN na.address ELSE nb.address END AS address,
         CASE WHEN t.customer_id IS NOT NULL THEN t.city WHEN na.customer_id IS NOT NULL THEN na.city ELSE nb.city END AS city,
         CASE WHEN t.customer_id IS NOT NULL THEN t.region WHEN na.customer_id IS NOT NULL THEN na.region ELSE nb.region END AS region,
         CASE WHEN t.customer_id IS NOT NULL THEN t.postal_code WHEN na.customer_id IS NOT NULL THEN na.postal_code ELSE nb.postal_code END AS postal_code,
         CASE WHEN t.customer_id IS NOT NULL THEN t.country WHEN na.customer_id IS NOT NULL THEN na.country ELSE nb.country END AS country,
         CASE WHEN t.customer_id IS NOT NULL THEN t.phone WHEN na.customer_id IS NOT NULL THEN na.phone ELSE nb.phone END AS phone,
         CASE WHEN t.customer_id IS NOT NULL THEN t.fax WHEN na.customer_id IS NOT NULL THEN na.fax ELSE nb.fax END AS fax
  FROM t FULL OUTER JOIN na ON na.customer_id = t.customer_id
         FULL OUTER JOIN nb ON nb.customer_id = coalesce(t.customer_id, na.customer_id)
)
SELECT CAST(coalesce(customer_key, (SELECT coalesce(max(customer_key), 0) FROM t)
         + row_number() OVER (PARTITION BY customer_key IS NULL ORDER BY first_rank, customer_id)) AS BIGINT) AS customer_key,
       customer_id, company_name, contact_name, contact_title, address, city, region, postal_code, country, phone, fax
FROM m
