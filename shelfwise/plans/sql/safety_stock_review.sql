WITH as_of AS (SELECT max(sales_date) AS d FROM order_lines),
skus AS (SELECT sku_no FROM sku_master UNION SELECT sku_no FROM stock_levels UNION SELECT sku_no FROM order_lines),
lines AS (SELECT DISTINCT line_id, sku_no, sales_date, coalesce(sales_qty, 0) AS qty FROM order_lines),
days AS (SELECT sku_no, d - range::int AS day FROM skus, as_of, range(60) WHERE sku_no IS NOT NULL),
daily AS (SELECT days.sku_no, day, coalesce(sum(qty), 0) AS qty FROM days
          LEFT JOIN lines ON lines.sku_no = days.sku_no AND sales_date = day GROUP BY 1, 2),
demand AS (SELECT sku_no, avg(qty) AS daily_mean, stddev_samp(qty) AS daily_sd FROM daily GROUP BY sku_no),
master AS (SELECT sku_no, max(supplier_name) AS supplier, max(safe_stock) AS set_stock FROM sku_master GROUP BY sku_no),
terms AS (SELECT sku_no, max(supplier_name) AS supplier, max(nullif(production_cycle, 0)) AS lead FROM purchase_lines GROUP BY sku_no),
slips AS (SELECT supplier_name, stddev_samp(actual_delivery_date - expected_delivery_date) AS slip_sd FROM purchase_lines
          WHERE actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL GROUP BY supplier_name)
SELECT sku_no, daily_mean, daily_sd, coalesce(slip_sd, 0) AS slip_sd,
       1.645 * sqrt(coalesce(lead, 30) * daily_sd ** 2 + daily_mean ** 2 * coalesce(slip_sd, 0) ** 2) AS safety_stock, set_stock
FROM demand LEFT JOIN master USING (sku_no) LEFT JOIN terms USING (sku_no)
LEFT JOIN slips ON supplier_name = coalesce(master.supplier, terms.supplier)
