-- Review flags per SKU.
WITH p AS (SELECT DISTINCT sku_no, sales_qty, aged_365_qty, raw_replenishment_qty AS r, supplier_moq AS m,
                  recommended_qty AS rec FROM ({{replenishment_plan}}) AS x),
st AS (SELECT sku_no, sum(coalesce(saleable_qty, 0)) AS sal, sum(coalesce(in_transit_qty, 0)) AS tr,
              sum(coalesce(po_qty, 0)) AS po FROM stock_levels WHERE sku_no IS NOT NULL GROUP BY sku_no),
pc AS (SELECT sku_no, max(nullif(production_cycle, 0)) AS cyc FROM purchase_lines GROUP BY sku_no),
prof AS ({{profit_context}})
SELECT p.sku_no, p.sales_qty <= 0 AS no_sales, (st.sku_no IS NULL OR st.sal < 0) AS bad_stock,
       p.aged_365_qty > 0 AS old_stock, (p.r > 0 AND p.m > 0 AND p.rec - p.r > p.r) AS large_moq,
       pc.cyc IS NULL AS missing_lead_time, coalesce(prof.marketplace_profit <= 0, false) AS weak_margin,
       coalesce(st.tr, 0) + coalesce(st.po, 0) > coalesce(st.sal, 0) AS large_inbound
FROM p LEFT JOIN st ON st.sku_no = p.sku_no LEFT JOIN pc ON pc.sku_no = p.sku_no
LEFT JOIN prof ON prof.sku_no = p.sku_no
