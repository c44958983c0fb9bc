-- include: star
, active AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', t.date) AS DATE) AS m
    FROM fact_orders f JOIN dim_time t ON t.time_key = f.order_date_key),
firsts AS (SELECT customer_key, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_later, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM active JOIN firsts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_customers
