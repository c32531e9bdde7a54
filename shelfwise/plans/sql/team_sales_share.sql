-- Each team's share of a SKU's positive windowed demand.
WITH t AS ({{team_window_sales}}), p AS (SELECT * FROM t WHERE team_qty > 0)
SELECT sku_no, team, team_qty, (sum(team_qty) OVER (PARTITION BY sku_no))::BIGINT AS sku_positive_qty,
       team_qty::DOUBLE / sum(team_qty) OVER (PARTITION BY sku_no) AS share
FROM p
