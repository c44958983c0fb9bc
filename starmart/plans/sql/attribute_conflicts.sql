-- Per column, shared keys whose two latest source rows disagree (null-safe, exact text).
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) rn
  FROM src_products WHERE source_db IN ('oltp1', 'oltp2')) WHERE rn = 1
),
pj AS (SELECT a.*, b.product_name AS b_product_name, b.supplier_id AS b_supplier_id, b.category_id AS b_category_id,
              b.quantity_per_unit AS b_quantity_per_unit, b.unit_price AS b_unit_price, b.units_in_stock AS b_units_in_stock,
              b.units_on_order AS b_units_on_order, b.reorder_level AS b_reorder_level, b.discontinued AS b_discontinued
       FROM p a JOIN p b ON a.product_id = b.product_id AND a.source_db = 'oltp1' AND b.source_db = 'oltp2'),
c AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, upper(rtrim(customer_id)) AS k,
    row_number() OVER (PARTITION BY source_db, upper(rtrim(customer_id)) ORDER BY extracted_at DESC) rn
  FROM src_customers WHERE source_db IN ('oltp1', 'oltp2')) WHERE rn = 1
),
cj AS (SELECT a.*, b.company_name AS b_company_name, b.contact_name AS b_contact_name, b.contact_title AS b_contact_title,
              b.address AS b_address, b.city AS b_city, b.region AS b_region, b.postal_code AS b_postal_code,
              b.country AS b_country, b.phone AS b_phone, b.fax AS b_fax
       FROM c a JOIN c b ON a.k = b.k AND a.source_db = 'oltp1' AND b.source_db = 'oltp2'),
s AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_db, supplier_id ORDER BY extracted_at DESC) rn
  FROM src_suppliers WHERE source_db IN ('oltp1', 'oltp2')) WHERE rn = 1
),
sj AS (SELECT a.*, b.company_name AS b_company_name, b.contact_name AS b_contact_name, b.contact_title AS b_contact_title,
              b.address AS b_address, b.city AS b_city, b.region AS b_region, b.postal_code AS b_postal_code,
              b.country AS b_country, b.phone AS b_phone, b.fax AS b_fax, b.homepage AS b_homepage
       FROM s a JOIN s b ON a.supplier_id = b.supplier_id AND a.source_db = 'oltp1' AND b.source_db = 'oltp2')
SELECT 'src_products' AS table_name, col AS column_name, CAST(shared AS BIGINT) AS shared_keys,
       CAST(n AS BIGINT) AS conflicting_keys FROM (
  SELECT count(*) AS shared,
    count(*) FILTER (WHERE product_name IS DISTINCT FROM b_product_name) AS product_name,
    count(*) FILTER (WHERE supplier_id IS DISTINCT FROM b_supplier_id) AS supplier_id,
    count(*) FILTER (WHERE category_id IS DISTINCT FROM b_category_id) AS category_id,
    count(*) FILTER (WHERE quantity_per_unit IS DISTINCT FROM b_quantity_per_unit) AS quantity_per_unit,
    count(*) FILTER (WHERE unit_price IS DISTINCT FROM b_unit_price) AS unit_price,
    count(*) FILTER (WHERE units_in_stock IS DISTINCT FROM b_units_in_stock) AS units_in_stock,
    count(*) FILTER (WHERE units_on_order IS DISTINCT FROM b_units_on_order) AS units_on_order,
    count(*) FILTER (WHERE reorder_level IS DISTINCT FROM b_reorder_level) AS reorder_level,
    count(*) FILTER (WHERE discontinued IS DISTINCT FROM b_discontinued) AS discontinued
  FROM pj) UNPIVOT (n FOR col IN (product_name, supplier_id, category_id, quantity_per_unit, unit_price,
                                  units_in_stock, units_on_order, reorder_level, discontinued))
UNION ALL
SELECT 'src_customers', col, shared, n FROM (
  SELECT count(*) AS shared,
    count(*) FILTER (WHERE company_name IS DISTINCT FROM b_company_name) AS company_name,
    count(*) FILTER (WHERE contact_name IS DISTINCT FROM b_contact_name) AS contact_name,
    count(*) FILTER (WHERE contact_title IS DISTINCT FROM b_contact_title) AS contact_title,
    count(*) FILTER (WHERE address IS DISTINCT FROM b_address) AS address,
    count(*) FILTER (WHERE city IS DISTINCT FROM b_city) AS city,
    count(*) FILTER (WHERE region IS DISTINCT FROM b_region) AS region,
    count(*) FILTER (WHERE postal_code IS DISTINCT FROM b_postal_code) AS postal_code,
    count(*) FILTER (WHERE country IS DISTINCT FROM b_country) AS country,
    count(*) FILTER (WHERE phone IS DISTINCT FROM b_phone) AS phone,
    count(*) FILTER (WHERE fax IS DISTINCT FROM b_fax) AS fax
  FROM cj) UNPIVOT (n FOR col IN (company_name, contact_name, contact_title, address, city, region, postal_code,
                                  country, phone, fax))
UNION ALL
SELECT 'src_suppliers', col, shared, n FROM (
  SELECT count(*) AS shared,
    count(*) FILTER (WHERE company_name IS DISTINCT FROM b_company_name) AS company_name,
    count(*) FILTER (WHERE contact_name IS DISTINCT FROM b_contact_name) AS contact_name,
    count(*) FILTER (WHERE contact_title IS DISTINCT FROM b_contact_title) AS contact_title,
    count(*) FILTER (WHERE address IS DISTINCT FROM b_address) AS address,
    count(*) FILTER (WHERE city IS DISTINCT FROM b_city) AS city,
    count(*) FILTER (WHERE region IS DISTINCT FROM b_region) AS region,
    count(*) FILTER (WHERE postal_code IS DISTINCT FROM b_postal_code) AS postal_code,
    count(*) FILTER (WHERE country IS DISTINCT FROM b_country) AS country,
    count(*) FILTER (WHERE phone IS DISTINCT FROM b_phone) AS phone,
    count(*) FILTER (WHERE fax IS DISTINCT FROM b_fax) AS fax,
    count(*) FILTER (WHERE homepage IS DISTINCT FROM b_homepage) AS homepage
  FROM sj) UNPIVOT (n FOR col IN (company_name, contact_name, contact_title, address, city, region, postal_code,
                                  country, phone, fax, homepage))
