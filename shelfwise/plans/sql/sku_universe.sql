-- SKUs the plan covers, and where each occurs.
SELECT sku_no, bool_or(m) AS in_master, bool_or(s) AS in_stock, bool_or(o) AS in_sales
FROM (
  SELECT sku_no, true AS m, false AS s, false AS o FROM sku_master
  UNION ALL SELECT sku_no, false, true, false FROM stock_levels
  UNION ALL SELECT sku_no, false, false, true FROM order_lines) AS u
WHERE sku_no IS NOT NULL
GROUP BY sku_no
