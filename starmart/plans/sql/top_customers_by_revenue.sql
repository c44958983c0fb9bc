-- include: star
-- Top ten customers by revenue per calendar year, ties by customer_id.
, per AS (
  SELECT CAST(t.year AS INTEGER) AS year, f.customer_key, CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue
  FROM fact_orders f JOIN dim_time t ON t.time_key = f.order_date_key GROUP BY 1, 2
),
ranked AS (
  SELECT per.year, CAST(row_number() OVER (PARTITION BY per.year ORDER BY per.revenue DESC, c.customer_id) AS INTEGER) AS rank,
         per.customer_key, c.customer_id, c.company_name, per.revenue
  FROM per JOIN dim_customers c ON c.customer_key = per.customer_key
)
SELECT * FROM ranked WHERE rank <= 10
