-- include: star
-- Gross and net-of-discount revenue per year; the discount is rounded to 4 places first.
, n AS (
  SELECT CAST(order_date_key // 10000 AS INTEGER) AS year, total_price,
         round(unit_price * CAST(quantity AS DECIMAL(10,0)) * (1 - round(CAST(discount AS DECIMAL(20,10)), 4)), 4) AS net
  FROM fact_orders
)
SELECT year, CAST(sum(total_price) AS DECIMAL(38,4)) AS gross, CAST(sum(net) AS DECIMAL(38,4)) AS net,
       CAST(sum(total_price) - sum(net) AS DECIMAL(38,4)) AS discount_given
FROM n GROUP BY 1
