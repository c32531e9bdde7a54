-- SKUs of similar code or equal product for listings whose code is no internal SKU, by comparing all pairs.
WITH skus AS (SELECT sku_no, lower(trim(sku_no)) AS code, list(DISTINCT spu_no) FILTER (spu_no IS NOT NULL) AS products
              FROM sku_master WHERE sku_no IS NOT NULL GROUP BY ALL),
wanted AS (SELECT listing_id, spu_no, coalesce(lower(trim(marketplace_sku_no)), '') AS code FROM marketplace_listings
           WHERE marketplace_sku_no IS NULL OR lower(trim(marketplace_sku_no)) NOT IN (SELECT code FROM skus)),
codes AS (SELECT code, CASE WHEN length(code) = 0 THEN [] WHEN length(code) < 3 THEN [code]
                       ELSE list_distinct([substring(code, i, 3) FOR i IN range(1, length(code) - 1)]) END AS runs
          FROM (SELECT code FROM skus UNION SELECT code FROM wanted)),
compared AS (
  SELECT a.code AS listed, b.code, len(list_intersect(a.runs, b.runs)) AS n, len(a.runs) + len(b.runs) - n AS all_runs
  FROM codes a CROSS JOIN codes b WHERE a.code IN (SELECT code FROM wanted) AND b.code IN (SELECT code FROM skus))
SELECT * FROM (
  SELECT listing_id, sku_no, CASE WHEN n > 0 THEN n / all_runs ELSE 0 END::DOUBLE AS similarity,
    coalesce(list_contains(products, spu_no), false) AS same_product
  FROM wanted JOIN compared ON listed = wanted.code JOIN skus ON skus.code = compared.code)
WHERE similarity >= 0.6 OR same_product
