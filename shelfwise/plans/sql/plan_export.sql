-- The 44 delivered plan columns, rounded half away from zero from exact values.
WITH plan_date AS (SELECT max(sales_date) AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
win AS (SELECT l.* FROM lines l, plan_date WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL),
sw AS ({{sales_window}}),
inv AS ({{inventory_rollup}}),
pt AS ({{purchase_terms}}),
pu AS ({{promotion_uplift}}),
ar AS ({{aging_risk}}),
pr AS (SELECT DISTINCT ON (profit_id) * FROM order_profit),
pairs AS (SELECT p.* FROM pr p JOIN win w ON w.platform_order_no = p.platform_order_no AND w.sku_no = p.sku_no),
pc AS (SELECT sku_no, sum(coalesce(net_sales_amount, 0)) AS net, sum(coalesce(gross_profit_amount, 0)) AS gross,
              sum(coalesce(marketplace_profit, 0)) AS mkt,
              sum(nullif(gross_profit_rate, 0)) AS g_sum, count(nullif(gross_profit_rate, 0)) AS g_n,
              sum(nullif(marketplace_profit_rate, 0)) AS m_sum, count(nullif(marketplace_profit_rate, 0)) AS m_n
       FROM pairs GROUP BY sku_no),
p AS ({{replenishment_plan:extra=, m_name, m_supplier, m_category, m_brand, m_spu}}),
j AS (
  SELECT p.*, sw.sales_amount, sw.order_count, sw.first_sales_date, sw.last_sales_date,
         inv.unsellable_qty, inv.in_transit_qty, inv.po_qty, inv.warehouse_count, inv.warehouses,
         pt.supplier_name AS pt_supplier, pu.next_promotion_start_date, pu.next_promotion_end_date,
         ar.aged_90_qty, ar.aged_120_qty, ar.aging_snapshot_date, pc.net, pc.gross, pc.mkt, pc.g_sum, pc.g_n, pc.m_sum, pc.m_n,
         (lead_time_days + target_days + safety_days) AS dd
  FROM p LEFT JOIN sw ON sw.sku_no = p.sku_no LEFT JOIN inv ON inv.sku_no = p.sku_no LEFT JOIN pt ON pt.sku_no = p.sku_no
  LEFT JOIN pu ON pu.sku_no = p.sku_no LEFT JOIN ar ON ar.sku_no = p.sku_no LEFT JOIN pc ON pc.sku_no = p.sku_no)
SELECT as_of_date, j.sku_no, j.m_name AS sku_name,
       j.m_spu AS spu_no,
       j.m_brand AS brand_name, coalesce(j.m_supplier, j.pt_supplier) AS supplier_name, j.m_category AS category_name, priority,
       ((sign(sales_qty) * ((2 * abs(sales_qty) * 10000 + 60) // 120))::DECIMAL(38,0) / 10000)::DECIMAL(24,4) AS daily_sales,
       sales_qty, coalesce(sales_amount, 0)::DECIMAL(28,2) AS sales_amount, coalesce(order_count, 0)::BIGINT AS order_count,
       first_sales_date, last_sales_date, inventory_qty, saleable_qty, coalesce(unsellable_qty, 0)::BIGINT AS unsellable_qty,
       coalesce(in_transit_qty, 0)::BIGINT AS in_transit_qty, coalesce(po_qty, 0)::BIGINT AS po_qty, stock_position_qty,
       CASE WHEN sales_qty > 0 THEN ((sign(stock_position_qty) * ((2 * abs(stock_position_qty * 60) * 10 + sales_qty)
            // (2 * sales_qty)))::DECIMAL(38,0) / 10)::DECIMAL(24,1) END AS coverage_days,
       lead_time_days, target_days, safety_days, max_stock_days, dd::INT AS demand_days,
       (sign(sales_qty * dd + promo_planned_qty * 60) * ((2 * abs(sales_qty * dd + promo_planned_qty * 60) + 60) // 120))::BIGINT
         AS target_stock_qty,
       raw_replenishment_qty, supplier_moq, recommended_qty, promo_planned_qty, next_promotion_start_date,
       next_promotion_end_date, coalesce(aged_90_qty, 0)::BIGINT AS aged_90_qty, coalesce(aged_120_qty, 0)::BIGINT AS aged_120_qty,
       aged_365_qty, aging_snapshot_date,
       coalesce(net, 0)::DECIMAL(28,2) AS net_sales_amount, coalesce(gross, 0)::DECIMAL(28,2) AS gross_profit_amount,
       coalesce(mkt, 0)::DECIMAL(28,2) AS marketplace_profit,
       CASE WHEN g_n > 0 THEN ((sign(g_sum) * ((2 * abs(g_sum * 10000)::HUGEINT * 100 + g_n * 10000) // (2 * g_n * 10000)))::DECIMAL(38,0)
            / 100)::DECIMAL(12,2) END AS avg_gross_profit_rate,
       CASE WHEN m_n > 0 THEN ((sign(m_sum) * ((2 * abs(m_sum * 10000)::HUGEINT * 100 + m_n * 10000) // (2 * m_n * 10000)))::DECIMAL(38,0)
            / 100)::DECIMAL(12,2) END AS avg_marketplace_profit_rate,
       warehouse_count, warehouses
FROM j
