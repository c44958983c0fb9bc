-- The customer dimension with an insert-only merge: oltp1 wins every column of a shared customer.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(rtrim(customer_id)) AS customer_id),
           row_number() OVER (PARTITION BY source_db, upper(rtrim(customer_id)) ORDER BY extracted_at DESC) AS rn
    FROM src_customers WHERE source_db IN ('oltp1', 'oltp2')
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
         CASE WHEN a.customer_id IS NOT NULL THEN a.company_name ELSE b.company_name END AS company_name,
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
