-- SKUs holding more than 1% of order lines.
WITH c AS (SELECT sku_no, count(*) AS n FROM order_lines WHERE sku_no IS NOT NULL GROUP BY sku_no),
t AS (SELECT sum(n) AS total FROM c)
SELECT sku_no, n::DOUBLE AS approx_lines, n::DOUBLE / total AS share FROM c, t WHERE n > total * 0.01
