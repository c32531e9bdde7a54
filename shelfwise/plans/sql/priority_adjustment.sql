-- Review score per SKU; the label is unchanged.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
p AS (SELECT DISTINCT sku_no, sales_qty AS q, stock_position_qty AS pos, lead_time_days AS lead, safety_days AS saf,
             promo_planned_qty AS promo, aged_365_qty AS aged, raw_replenishment_qty AS r, supplier_moq AS m,
             recommended_qty AS rec, priority FROM ({{replenishment_plan}}) AS x),
prof AS ({{profit_context}}),
oo AS ({{one_off_demand}}),
dl AS (SELECT sku_no, avg(delay_days) AS d FROM inbound_shipments, plan_date
       WHERE delay_days IS NOT NULL AND sku_no IS NOT NULL
         AND shipping_date BETWEEN plan_date.d - 179 AND plan_date.d GROUP BY sku_no),
s AS (
  SELECT p.sku_no, p.priority,
         (CASE WHEN prof.avg_gross_profit_rate >= 30 AND p.q > 0 AND p.pos * 60 < (p.lead + p.saf) * p.q THEN 1 ELSE 0 END
          + CASE WHEN p.promo > 0 THEN 1 ELSE 0 END
          + CASE WHEN dl.d > 7 THEN 1 ELSE 0 END
          - CASE WHEN p.aged > 0 THEN 1 ELSE 0 END
          - CASE WHEN prof.marketplace_profit <= 0 THEN 1 ELSE 0 END
          - CASE WHEN p.q <= 0 OR coalesce(oo.one_off, false) THEN 1 ELSE 0 END
          - CASE WHEN p.r > 0 AND p.m > 0 AND p.rec - p.r > p.r THEN 1 ELSE 0 END)::INT AS score
  FROM p LEFT JOIN prof ON prof.sku_no = p.sku_no LEFT JOIN oo ON oo.sku_no = p.sku_no
  LEFT JOIN dl ON dl.sku_no = p.sku_no)
SELECT sku_no, priority, score, score > 0 AS raised, score < 0 AS lowered FROM s
