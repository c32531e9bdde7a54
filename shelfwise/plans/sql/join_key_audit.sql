-- Join cardinality between sources without foreign keys.
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
profit AS (SELECT DISTINCT ON (profit_id) * FROM order_profit),
pairs AS (
  SELECT 'sales_sku' AS relation, sku_no AS k1, '' AS k2, 'L' AS side FROM lines
  UNION ALL SELECT 'sales_sku', sku_no, '', 'R' FROM sku_master
  UNION ALL SELECT 'stock_sku', sku_no, '', 'L' FROM stock_levels
  UNION ALL SELECT 'stock_sku', sku_no, '', 'R' FROM sku_master
  UNION ALL SELECT 'purchase_sku', sku_no, '', 'L' FROM purchase_lines
  UNION ALL SELECT 'purchase_sku', sku_no, '', 'R' FROM sku_master
  UNION ALL SELECT 'promotion_sku', sku_no, '', 'L' FROM promotion_plans
  UNION ALL SELECT 'promotion_sku', sku_no, '', 'R' FROM sku_master
  UNION ALL SELECT 'sales_store', store_name, '', 'L' FROM lines
  UNION ALL SELECT 'sales_store', store_name, '', 'R' FROM shops
  UNION ALL SELECT 'profit_line', platform_order_no, sku_no, 'L' FROM profit
  UNION ALL SELECT 'profit_line', platform_order_no, sku_no, 'R' FROM lines),
lk AS (SELECT relation, k1, k2, count(*) AS n FROM pairs WHERE side = 'L' AND k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY ALL),
rk AS (SELECT relation, k1, k2, count(*) AS n FROM pairs WHERE side = 'R' AND k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY ALL),
l AS (SELECT relation, count(*) AS left_rows, count(*) FILTER (WHERE k1 IS NULL OR k2 IS NULL) AS null_key_rows
      FROM pairs WHERE side = 'L' GROUP BY relation),
m AS (SELECT lk.relation, count(*) FILTER (WHERE rk.n IS NULL) AS orphan_keys,
             coalesce(sum(lk.n) FILTER (WHERE rk.n IS NULL), 0) AS orphan_rows,
             coalesce(sum(lk.n * rk.n), 0) AS join_rows
      FROM lk LEFT JOIN rk ON rk.relation = lk.relation AND rk.k1 = lk.k1 AND rk.k2 = lk.k2 GROUP BY lk.relation),
d AS (SELECT relation, count(*) FILTER (WHERE n > 1) AS dup_right_keys FROM rk GROUP BY relation)
SELECT l.relation, l.left_rows::BIGINT AS left_rows, l.null_key_rows::BIGINT AS null_key_rows,
       coalesce(m.orphan_keys, 0)::BIGINT AS orphan_keys, coalesce(m.orphan_rows, 0)::BIGINT AS orphan_rows,
       coalesce(d.dup_right_keys, 0)::BIGINT AS dup_right_keys, coalesce(m.join_rows, 0)::BIGINT AS join_rows
FROM l LEFT JOIN m ON m.relation = l.relation LEFT JOIN d ON d.relation = l.relation
