WITH held AS (SELECT DISTINCT order_id, product_id FROM src_order_details),
each AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT p.*, a.n AS orders_a, b.n AS orders_b,
       p.orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL) p
JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
