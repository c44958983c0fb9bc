-- oltp2's normalised customer codes, matched against oltp1's.
SELECT DISTINCT upper(rtrim(customer_id)) AS customer_id,
       CASE WHEN upper(rtrim(customer_id)) IN (SELECT upper(rtrim(customer_id)) FROM src_customers
                                               WHERE source_db = 'oltp1' AND customer_id IS NOT NULL)
            THEN 'matched' ELSE 'new' END AS status
FROM src_customers WHERE source_db = 'oltp2' AND customer_id IS NOT NULL
