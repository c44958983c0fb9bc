-- Source values too wide or too large for the warehouse column they feed.
SELECT 'src_products' AS table_name, 'product_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(product_name))) AS INTEGER) AS max_length
FROM src_products WHERE length(rtrim(product_name)) > 40 GROUP BY source_db
UNION ALL
SELECT 'src_products' AS table_name, 'quantity_per_unit' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(quantity_per_unit))) AS INTEGER) AS max_length
FROM src_products WHERE length(rtrim(quantity_per_unit)) > 20 GROUP BY source_db
UNION ALL
SELECT 'src_products' AS table_name, 'units_in_stock' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(NULL AS INTEGER) AS max_length
FROM src_products WHERE units_in_stock NOT BETWEEN -32768 AND 32767 GROUP BY source_db
UNION ALL
SELECT 'src_products' AS table_name, 'units_on_order' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(NULL AS INTEGER) AS max_length
FROM src_products WHERE units_on_order NOT BETWEEN -32768 AND 32767 GROUP BY source_db
UNION ALL
SELECT 'src_products' AS table_name, 'reorder_level' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(NULL AS INTEGER) AS max_length
FROM src_products WHERE reorder_level NOT BETWEEN -32768 AND 32767 GROUP BY source_db
UNION ALL
SELECT 'src_categories' AS table_name, 'category_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(category_name))) AS INTEGER) AS max_length
FROM src_categories WHERE length(rtrim(category_name)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'customer_id' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(customer_id))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(customer_id)) > 5 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'company_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(company_name))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(company_name)) > 40 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'contact_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(contact_name))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(contact_name)) > 30 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'contact_title' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(contact_title))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(contact_title)) > 30 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'address' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(address))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(address)) > 60 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'city' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(city))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(city)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'region' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(region))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(region)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'postal_code' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(postal_code))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(postal_code)) > 10 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'country' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(country))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(country)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'phone' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(phone))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(phone)) > 24 GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, 'fax' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(fax))) AS INTEGER) AS max_length
FROM src_customers WHERE length(rtrim(fax)) > 24 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'company_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(company_name))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(company_name)) > 40 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'contact_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(contact_name))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(contact_name)) > 30 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'contact_title' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(contact_title))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(contact_title)) > 30 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'address' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(address))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(address)) > 60 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'city' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(city))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(city)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'region' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(region))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(region)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'postal_code' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(postal_code))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(postal_code)) > 10 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'country' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(country))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(country)) > 15 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'phone' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(phone))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(phone)) > 24 GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, 'fax' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(fax))) AS INTEGER) AS max_length
FROM src_suppliers WHERE length(rtrim(fax)) > 24 GROUP BY source_db
UNION ALL
SELECT 'src_shippers' AS table_name, 'company_name' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(company_name))) AS INTEGER) AS max_length
FROM src_shippers WHERE length(rtrim(company_name)) > 40 GROUP BY source_db
UNION ALL
SELECT 'src_shippers' AS table_name, 'phone' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(max(length(rtrim(phone))) AS INTEGER) AS max_length
FROM src_shippers WHERE length(rtrim(phone)) > 24 GROUP BY source_db
UNION ALL
SELECT 'src_order_details' AS table_name, 'quantity' AS column_name, source_db, CAST(count(*) AS BIGINT) AS violation_rows, CAST(NULL AS INTEGER) AS max_length
FROM src_order_details WHERE quantity NOT BETWEEN -32768 AND 32767 GROUP BY source_db
