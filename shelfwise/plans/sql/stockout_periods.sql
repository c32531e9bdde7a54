-- Runs of recorded days without saleable stock, with the units shipped in the 28 days before.
WITH d AS (SELECT sku_no, physical_warehouse_name AS w, stock_date, sum(saleable_qty) AS stock
           FROM (SELECT DISTINCT ON (history_id) * FROM stock_history)
           WHERE sku_no IS NOT NULL AND physical_warehouse_name IS NOT NULL AND saleable_qty IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY sku_no, w ORDER BY stock_date) AS k,
             max(stock_date) OVER (PARTITION BY sku_no, w) AS last FROM d),
r AS (SELECT *, k - row_number() OVER (PARTITION BY sku_no, w ORDER BY stock_date) AS run FROM n WHERE stock <= 0),
p AS (SELECT sku_no, w, last, min(stock_date) AS start_date, max(stock_date) AS end_date, count(*) AS days_out
      FROM r GROUP BY sku_no, w, last, run),
s AS (SELECT sku_no, physical_warehouse_name AS w, sales_date, sum(coalesce(sales_qty, 0)) AS units
      FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) JOIN line_warehouses USING (line_id) GROUP BY ALL)
SELECT sku_no, w AS physical_warehouse_name, start_date, end_date, days_out, end_date = last AS ongoing,
       coalesce((SELECT sum(units) FROM s WHERE s.sku_no = p.sku_no AND s.w = p.w
                 AND s.sales_date BETWEEN p.start_date - 28 AND p.start_date - 1), 0)::BIGINT AS units_before
FROM p
