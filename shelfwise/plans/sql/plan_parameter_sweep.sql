-- Plan totals over a grid of default lead and safety days.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
grid AS (SELECT a AS lead_default, b AS safety_default FROM (VALUES (20), (30), (45)) x(a), (VALUES (7), (14), (21)) y(b)),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
win AS (SELECT l.* FROM lines l, plan_date WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL),
sales AS (SELECT sku_no, sum(coalesce(sales_qty, 0))::BIGINT AS q FROM win GROUP BY sku_no),
universe AS (
  SELECT sku_no FROM sku_master WHERE sku_no IS NOT NULL
  UNION SELECT sku_no FROM stock_levels WHERE sku_no IS NOT NULL
  UNION SELECT sku_no FROM order_lines WHERE sku_no IS NOT NULL),
plan_rows AS (SELECT u.sku_no FROM universe u LEFT JOIN sku_master m ON m.sku_no = u.sku_no),
stock AS (
  SELECT sku_no, sum(coalesce(saleable_qty, 0))::BIGINT AS saleable, sum(coalesce(inventory_qty, 0))::BIGINT AS inv,
         sum(coalesce(in_transit_qty, 0))::BIGINT AS transit, sum(coalesce(po_qty, 0))::BIGINT AS po,
         max(nullif(target_stock_days, 0)) AS tgt, max(nullif(safe_stock_days, 0)) AS saf, max(nullif(max_stock_days, 0)) AS mx
  FROM stock_levels GROUP BY sku_no),
terms AS (SELECT sku_no, max(nullif(production_cycle, 0)) AS lead, max(nullif(supplier_moq, 0)) AS moq FROM purchase_lines GROUP BY sku_no),
promo AS (
  SELECT p.sku_no, g.lead_default, g.safety_default, sum(coalesce(plan_discount_count, 0))::BIGINT AS promo
  FROM promotion_plans p, plan_date, grid g
  WHERE promotion_start_date <= plan_date.d + (g.lead_default + 45 + g.safety_default) AND promotion_end_date >= plan_date.d
  GROUP BY ALL),
ag AS (SELECT DISTINCT ON (snapshot_id) * FROM aging_snapshots),
newest AS (SELECT sku_no, max(snapshot_date) AS d FROM ag WHERE sku_no IS NOT NULL GROUP BY sku_no),
aging AS (SELECT a.sku_no, sum(coalesce(up_365_qty, 0))::BIGINT AS aged FROM ag a JOIN newest n ON a.sku_no = n.sku_no AND a.snapshot_date = n.d GROUP BY a.sku_no),
base AS (
  SELECT g.lead_default, g.safety_default, coalesce(s.q, 0) AS q, coalesce(st.saleable, 0) AS saleable, coalesce(st.inv, 0) AS inv,
         coalesce(st.saleable, 0) + coalesce(st.transit, 0) + coalesce(st.po, 0) AS pos,
         coalesce(t.lead, g.lead_default) AS lead, coalesce(st.tgt, 45) AS tgt, coalesce(st.saf, g.safety_default) AS saf,
         coalesce(st.mx, g.lead_default + 45 + g.safety_default) AS mx, coalesce(t.moq, 0) AS moq, coalesce(p.promo, 0) AS promo,
         coalesce(a.aged, 0) AS aged
  FROM plan_rows r CROSS JOIN grid g
  LEFT JOIN sales s ON s.sku_no = r.sku_no LEFT JOIN stock st ON st.sku_no = r.sku_no LEFT JOIN terms t ON t.sku_no = r.sku_no
  LEFT JOIN promo p ON p.sku_no = r.sku_no AND p.lead_default = g.lead_default AND p.safety_default = g.safety_default
  LEFT JOIN aging a ON a.sku_no = r.sku_no),
calc AS (SELECT *, CASE WHEN q * (lead + tgt + saf) + (promo - pos) * 60 > 0 THEN (q * (lead + tgt + saf) + (promo - pos) * 60 + 59) // 60 ELSE 0 END AS raw FROM base),
fin AS (
  SELECT *, CASE WHEN raw <= 0 THEN 0 WHEN moq > 0 THEN ((raw + moq - 1) // moq) * moq ELSE raw END AS rec,
         CASE WHEN q > 0 AND saleable <= 0 THEN 'stockout'
              WHEN q > 0 AND pos * 60 < lead * q THEN 'critical_before_lead_time' ELSE 'other' END AS pr
  FROM calc)
SELECT lead_default::INT AS lead_time_days, safety_default::INT AS safety_days, count(*)::BIGINT AS plan_rows,
       count(*) FILTER (WHERE rec > 0)::BIGINT AS ordered_rows, sum(rec)::BIGINT AS total_recommended_qty,
       count(*) FILTER (WHERE pr = 'stockout')::BIGINT AS stockout_rows,
       count(*) FILTER (WHERE pr = 'critical_before_lead_time')::BIGINT AS critical_rows
FROM fin GROUP BY lead_default, safety_default
