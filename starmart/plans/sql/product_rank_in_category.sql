-- include: star
-- Products ranked by revenue within their category; equal revenues share a rank.
, per AS (SELECT product_key, CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue FROM fact_orders GROUP BY 1)
SELECT per.product_key, p.product_id, p.category_name, per.revenue,
       CAST(rank() OVER (PARTITION BY p.category_name ORDER BY per.revenue DESC) AS INTEGER) AS rank
FROM per JOIN dim_products p ON p.product_key = per.product_key
