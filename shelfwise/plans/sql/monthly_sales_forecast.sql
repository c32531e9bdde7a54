-- Six-month run-rate forecast by team, SKU and month.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
t AS ({{team_window_sales}}),
m AS (SELECT (date_trunc('month', d) + to_months(i))::DATE AS month FROM plan_date, range(1, 7) r(i))
SELECT team, sku_no, month,
       ((greatest(team_qty, 0) * day(last_day(month)) * 2 + 60) // 120)::BIGINT AS forecast_qty
FROM t, m
