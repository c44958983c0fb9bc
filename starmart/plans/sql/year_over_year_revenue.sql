-- include: star
-- Revenue per year with the previous year's revenue and growth.
, y AS (SELECT CAST(order_date_key // 10000 AS INTEGER) AS year, CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue
        FROM fact_orders GROUP BY 1)
SELECT y.year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM y LEFT JOIN y p ON p.year = y.year - 1
