-- Plan totals per category and brand with subtotals and a grand total.
SELECT CASE grouping(m_category, m_brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       m_category AS category_name, m_brand AS brand_name, count(*)::BIGINT AS plan_rows,
       count(*) FILTER (WHERE recommended_qty > 0)::BIGINT AS ordered_rows, sum(recommended_qty)::BIGINT AS recommended_qty,
       sum(sales_qty)::BIGINT AS sales_qty
FROM ({{replenishment_plan:extra=, m_name, m_supplier, m_price, m_category, m_brand}}) x GROUP BY ROLLUP (m_category, m_brand)
