-- Forecast of the newest batch holding each closed team, SKU and month against actual sales.
WITH fl AS (SELECT * FROM ({{stored_sheet_lines}}) f
            WHERE month < date_trunc('month', (SELECT max(sales_date) FROM order_lines))::DATE),
pb AS (SELECT team, sku_no, month, batch_id, loaded_at, sum(units) AS units FROM fl GROUP BY ALL),
nb AS (SELECT team, sku_no, month, arg_max(batch_id, (loaded_at, batch_id)) AS batch_id FROM pb GROUP BY ALL),
a AS ({{team_monthly_sales}})
SELECT nb.team, nb.sku_no, nb.month, nb.batch_id, pb.units::BIGINT AS forecast_qty,
       coalesce(a.sales_qty, 0)::BIGINT AS actual_qty, abs(pb.units - coalesce(a.sales_qty, 0))::BIGINT AS abs_error
FROM nb JOIN pb ON pb.team = nb.team AND pb.sku_no = nb.sku_no AND pb.month = nb.month AND pb.batch_id = nb.batch_id
LEFT JOIN a ON a.team = nb.team AND a.sku_no = nb.sku_no AND a.month = nb.month
