-- Distribution of recording lag after the sale.
WITH l AS (SELECT (created_at::DATE - sales_date)::INT AS lag_days, coalesce(sales_qty, 0) AS q
           FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x WHERE sales_date IS NOT NULL),
g AS (SELECT lag_days, count(*)::BIGINT AS lines, sum(q)::BIGINT AS sales_qty FROM l GROUP BY lag_days)
SELECT lag_days, lines, sales_qty, lines::DOUBLE / sum(lines) OVER () AS share,
       (sum(lines) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         / sum(lines) OVER () AS cumulative_share
FROM g
