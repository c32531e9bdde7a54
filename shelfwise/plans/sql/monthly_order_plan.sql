-- Monthly orders split among teams by largest remainder.
WITH m AS ({{monthly_replenishment}}), s AS ({{team_sales_share}}),
j AS (SELECT m.sku_no, m.month, m.order_qty, m.order_by_date, s.team, s.team_qty, s.sku_positive_qty
      FROM m LEFT JOIN s ON s.sku_no = m.sku_no WHERE m.order_qty > 0),
f AS (SELECT *, CASE WHEN team IS NULL THEN order_qty ELSE (order_qty * team_qty) // sku_positive_qty END AS fl,
             CASE WHEN team IS NULL THEN 0 ELSE (order_qty * team_qty) % sku_positive_qty END AS rem FROM j),
g AS (SELECT *, order_qty - sum(fl) OVER (PARTITION BY sku_no, month) AS lft,
             row_number() OVER (PARTITION BY sku_no, month ORDER BY rem DESC, team) AS rk FROM f),
o AS (SELECT coalesce(team, 'UNASSIGNED') AS team, sku_no, month,
             (fl + CASE WHEN rk <= lft THEN 1 ELSE 0 END)::BIGINT AS order_qty, order_by_date FROM g)
SELECT * FROM o WHERE order_qty > 0
