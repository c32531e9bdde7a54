-- Recommended orders per supplier at master purchase price.
WITH p AS (SELECT * FROM ({{replenishment_plan:extra=, m_name, m_supplier, m_price, m_category, m_brand}}) x WHERE recommended_qty > 0),
t AS (SELECT sku_no, max(supplier_name) AS s FROM purchase_lines GROUP BY sku_no)
SELECT coalesce(p.m_supplier, t.s) AS supplier_name, count(*)::BIGINT AS sku_rows, sum(recommended_qty)::BIGINT AS recommended_qty,
       sum(recommended_qty * m_price)::DECIMAL(38,2) AS order_value, count(m_price)::BIGINT AS priced_rows
FROM p LEFT JOIN t ON t.sku_no = p.sku_no GROUP BY 1
