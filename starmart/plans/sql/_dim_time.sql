-- The calendar: one row per day from 1970-12-29 to 2049-12-31.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS time_key,
       CAST(d AS TIMESTAMP) AS date,
       dayname(d) AS day,
       CAST(dayofweek(d) + 1 AS VARCHAR) AS day_of_week,
       CAST(day(d) AS VARCHAR) AS day_of_month,
       CAST(dayofyear(d) AS VARCHAR) AS day_of_year,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS VARCHAR) AS week_of_year,
       monthname(d) AS month,
       CAST(month(d) AS VARCHAR) AS month_of_year,
       CASE quarter(d) WHEN 1 THEN 'First' WHEN 2 THEN 'Second' WHEN 3 THEN 'Third' WHEN 4 THEN 'Fourth' END
         AS quarter_of_year,
       CAST(year(d) AS VARCHAR) AS year
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '1970-12-29', DATE '2050-01-01', INTERVAL 1 DAY))
