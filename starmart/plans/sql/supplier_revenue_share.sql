-- include: star
-- Each supplier's revenue and share of the total.
, per AS (SELECT supplier_key, CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue, count(*) AS fact_rows
          FROM fact_orders GROUP BY 1),
tot AS (SELECT sum(total_price) AS total FROM fact_orders)
SELECT per.supplier_key, s.supplier_id, per.revenue, per.fact_rows,
       CASE WHEN tot.total <> 0 THEN CAST(per.revenue AS DOUBLE) / CAST(tot.total AS DOUBLE) END AS share
FROM per JOIN dim_suppliers s ON s.supplier_key = per.supplier_key CROSS JOIN tot
