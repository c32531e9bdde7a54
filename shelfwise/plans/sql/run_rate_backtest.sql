-- Weekly backtest of the 60-day run rate against the next 89 days.
WITH l AS (SELECT sku_no, sales_date, coalesce(sales_qty, 0) AS q FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x
           WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL),
d AS (SELECT (DATE '2024-01-01' + (7 * i)::INT)::DATE AS d FROM range(0, 40) r(i)),
per AS (SELECT d.d, l.sku_no, sum(CASE WHEN l.sales_date BETWEEN d.d - 59 AND d.d THEN q ELSE 0 END) AS q,
               sum(CASE WHEN l.sales_date BETWEEN d.d + 1 AND d.d + 89 THEN q ELSE 0 END) AS actual
        FROM d JOIN l ON l.sales_date BETWEEN d.d - 59 AND d.d + 89 GROUP BY ALL),
k AS (SELECT * FROM per WHERE q <> 0 OR actual <> 0)
SELECT d AS as_of_date, count(*)::BIGINT AS sku_count, sum(q * 89 / 60.0)::DOUBLE AS forecast_units,
       sum(actual)::BIGINT AS actual_units, sum(abs(q * 89 / 60.0 - actual))::DOUBLE AS abs_error,
       CASE WHEN sum(actual) <> 0 THEN sum(abs(q * 89 / 60.0 - actual))::DOUBLE / sum(actual) END AS wape
FROM k GROUP BY d
