-- Nearest-rank percentiles of daily units per SKU, zero days included, from first sale to the last sale date.
WITH l AS (SELECT sku_no, sales_date, coalesce(sales_qty, 0) AS q FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x
           WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL),
mx AS (SELECT max(sales_date) AS d FROM l),
daily AS (SELECT sku_no, sales_date, sum(q) AS u FROM l GROUP BY ALL),
fs AS (SELECT sku_no, min(sales_date) AS f, sum(u) AS total FROM daily GROUP BY sku_no),
dense AS (SELECT fs.sku_no, g.day::DATE AS day FROM fs, mx, generate_series(fs.f, mx.d, INTERVAL 1 DAY) g(day)),
v AS (SELECT d.sku_no, coalesce(daily.u, 0) AS u FROM dense d
      LEFT JOIN daily ON daily.sku_no = d.sku_no AND daily.sales_date = d.day),
r AS (SELECT sku_no, u, row_number() OVER (PARTITION BY sku_no ORDER BY u) AS rn, count(*) OVER (PARTITION BY sku_no) AS n FROM v)
SELECT r.sku_no, max(n)::BIGINT AS days,
       min(u) FILTER (WHERE rn >= greatest(1, ceil(n * 0.5)))::DOUBLE AS p50,
       min(u) FILTER (WHERE rn >= greatest(1, ceil(n * 0.9)))::DOUBLE AS p90,
       min(u) FILTER (WHERE rn >= greatest(1, ceil(n * 0.99)))::DOUBLE AS p99,
       max(fs.total)::DOUBLE / max(n) AS mean_daily
FROM r JOIN fs ON fs.sku_no = r.sku_no GROUP BY r.sku_no
