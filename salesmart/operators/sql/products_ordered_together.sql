-- Pairs of products in one order, and how much more often than by chance.
WITH b AS (SELECT DISTINCT order_number, product_code FROM order_lines),
     o AS (SELECT product_code, COUNT(*) AS n FROM b GROUP BY ALL),
     p AS (SELECT x.product_code AS product_a, y.product_code AS product_b, COUNT(*) AS n
           FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_code < y.product_code GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_together, oa.n AS orders_a, ob.n AS orders_b,
       p.n * (SELECT COUNT(DISTINCT order_number) FROM b)::DOUBLE / (oa.n::DOUBLE * ob.n) AS lift
FROM p JOIN o oa ON oa.product_code = product_a JOIN o ob ON ob.product_code = product_b
