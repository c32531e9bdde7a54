-- Default replenishment plan: one row per master row plus other SKUs of stock or sales.
WITH plan_date AS (SELECT ${as_of|max(sales_date)} AS d FROM order_lines),
lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
win AS (
  SELECT l.* FROM lines l, plan_date
  WHERE l.sales_date BETWEEN plan_date.d - 59 AND plan_date.d AND l.sku_no IS NOT NULL AND ${sales_filter|TRUE}),
sales AS (SELECT sku_no, sum(coalesce(sales_qty, 0))::BIGINT AS q FROM win GROUP BY sku_no),
universe AS (
  SELECT sku_no FROM sku_master WHERE sku_no IS NOT NULL
  UNION SELECT sku_no FROM stock_levels WHERE sku_no IS NOT NULL
  UNION SELECT sku_no FROM order_lines WHERE sku_no IS NOT NULL),
plan_rows AS (
  SELECT u.sku_no, m.sku_name AS m_name, m.supplier_name AS m_supplier, m.purchase_price AS m_price,
         m.category_name AS m_category, m.brand_name AS m_brand, m.spu_no AS m_spu
  FROM universe u LEFT JOIN sku_master m ON m.sku_no = u.sku_no),
stock AS (
  SELECT sku_no,
         sum(coalesce(saleable_qty, 0))::BIGINT AS saleable,
         sum(coalesce(inventory_qty, 0))::BIGINT AS inv,
         sum(coalesce(in_transit_qty, 0))::BIGINT AS transit,
         sum(coalesce(po_qty, 0))::BIGINT AS po,
         max(nullif(target_stock_days, 0)) AS tgt,
         max(nullif(safe_stock_days, 0)) AS saf,
         max(nullif(max_stock_days, 0)) AS mx
  FROM stock_levels GROUP BY sku_no),
terms AS (
  SELECT sku_no, max(nullif(production_cycle, 0)) AS lead, max(nullif(supplier_moq, 0)) AS moq
  FROM purchase_lines GROUP BY sku_no),
promo AS (
  SELECT p.sku_no, sum(coalesce(plan_discount_count, 0))::BIGINT AS promo
  FROM promotion_plans p, plan_date
  WHERE promotion_start_date <= plan_date.d + 89 AND promotion_end_date >= plan_date.d
  GROUP BY p.sku_no),
ag AS (SELECT DISTINCT ON (snapshot_id) * FROM aging_snapshots),
newest AS (SELECT sku_no, max(snapshot_date) AS d FROM ag WHERE sku_no IS NOT NULL GROUP BY sku_no),
aging AS (
  SELECT a.sku_no, sum(coalesce(up_365_qty, 0))::BIGINT AS aged
  FROM ag a JOIN newest n ON a.sku_no = n.sku_no AND a.snapshot_date = n.d
  GROUP BY a.sku_no),
base AS (
  SELECT (SELECT d FROM plan_date) AS as_of_date, r.sku_no, r.m_name, r.m_supplier, r.m_price, r.m_category, r.m_brand, r.m_spu,
         coalesce(s.q, 0) AS q, coalesce(st.saleable, 0) AS saleable, coalesce(st.inv, 0) AS inv,
         coalesce(st.saleable, 0) + coalesce(st.transit, 0) + coalesce(st.po, 0) AS pos,
         coalesce(t.lead, 30) AS lead, coalesce(st.tgt, 45) AS tgt, coalesce(st.saf, 14) AS saf,
         coalesce(st.mx, 89) AS mx, coalesce(t.moq, 0) AS moq, coalesce(p.promo, 0) AS promo,
         coalesce(a.aged, 0) AS aged
  FROM plan_rows r
  LEFT JOIN sales s USING (sku_no) LEFT JOIN stock st USING (sku_no) LEFT JOIN terms t USING (sku_no)
  LEFT JOIN promo p USING (sku_no) LEFT JOIN aging a USING (sku_no)),
calc AS (
  SELECT *,
         CASE WHEN q * (lead + tgt + saf) + (promo - pos) * 60 > 0
              THEN (q * (lead + tgt + saf) + (promo - pos) * 60 + 59) // 60 ELSE 0 END AS raw
  FROM base)
SELECT as_of_date, sku_no, q AS sales_qty, saleable AS saleable_qty, inv AS inventory_qty,
       pos AS stock_position_qty,
       CASE WHEN q > 0 THEN (pos * 60)::DOUBLE / q END AS coverage_days,
       lead::INT AS lead_time_days, tgt::INT AS target_days, saf::INT AS safety_days,
       mx::INT AS max_stock_days, moq::BIGINT AS supplier_moq, promo AS promo_planned_qty,
       aged AS aged_365_qty, raw::BIGINT AS raw_replenishment_qty,
       (CASE WHEN raw <= 0 THEN 0 WHEN moq > 0 THEN ((raw + moq - 1) // moq) * moq ELSE raw END)::BIGINT
         AS recommended_qty,
       CASE WHEN q > 0 AND saleable <= 0 THEN 'stockout'
            WHEN q > 0 AND pos * 60 < lead * q THEN 'critical_before_lead_time'
            WHEN q > 0 AND pos * 60 < (lead + saf) * q THEN 'below_safety'
            WHEN q > 0 AND aged > 0 AND pos * 60 > mx * q THEN 'overstock_aging'
            WHEN raw > 0 THEN 'replenish'
            WHEN q = 0 AND inv > 0 THEN 'no_recent_sales'
            WHEN q = 0 THEN 'no_signal'
            ELSE 'healthy' END AS priority${extra|}
FROM calc
