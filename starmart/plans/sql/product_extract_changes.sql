-- First and latest extract of products extracted at two or more times.
SELECT product_id, source_db, min(extracted_at) AS first_extracted_at, max(extracted_at) AS latest_extracted_at,
       arg_min(unit_price, extracted_at) AS first_unit_price, arg_max(unit_price, extracted_at) AS latest_unit_price,
       CAST(arg_max(unit_price, extracted_at) - arg_min(unit_price, extracted_at) AS DECIMAL(20,4)) AS price_change,
       arg_min(units_in_stock, extracted_at) AS first_units_in_stock,
       arg_max(units_in_stock, extracted_at) AS latest_units_in_stock
FROM src_products GROUP BY 1, 2 HAVING count(DISTINCT extracted_at) >= 2
