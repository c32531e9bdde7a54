-- Ranked report rows with master name, supplier and price; ties broken by those values.
WITH t AS (SELECT sku_no, max(supplier_name) AS s FROM purchase_lines GROUP BY sku_no),
p AS (SELECT x.*, coalesce(x.m_supplier, t.s) AS supplier_name FROM ({{replenishment_plan:extra=, m_name, m_supplier, m_price, m_category, m_brand}}) x LEFT JOIN t ON t.sku_no = x.sku_no
      WHERE x.recommended_qty > 0 OR x.priority <> 'healthy')
SELECT *, row_number() OVER (
  ORDER BY CASE priority WHEN 'stockout' THEN 1 WHEN 'critical_before_lead_time' THEN 2 WHEN 'below_safety' THEN 3
                         WHEN 'replenish' THEN 4 WHEN 'overstock_aging' THEN 5 WHEN 'no_recent_sales' THEN 6
                         WHEN 'no_signal' THEN 7 ELSE 8 END,
           recommended_qty DESC, sales_qty DESC, sku_no, m_name NULLS FIRST, supplier_name NULLS FIRST,
           m_supplier NULLS FIRST, m_category NULLS FIRST, m_brand NULLS FIRST, m_price NULLS FIRST)::BIGINT AS plan_rank
FROM p
