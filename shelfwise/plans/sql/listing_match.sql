-- Marketplace listing SKUs against internal SKUs.
WITH ex AS (SELECT DISTINCT sku_no FROM sku_master WHERE sku_no IS NOT NULL),
lo AS (SELECT DISTINCT lower(trim(sku_no)) AS k FROM sku_master WHERE sku_no IS NOT NULL),
r AS (SELECT l.marketplace_sku_no AS key, ex.sku_no IS NOT NULL AS is_exact, lo.k IS NOT NULL AS is_loose
      FROM marketplace_listings l LEFT JOIN ex ON ex.sku_no = l.marketplace_sku_no
      LEFT JOIN lo ON lo.k = lower(trim(l.marketplace_sku_no)))
SELECT count(*)::BIGINT AS listings, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE is_exact)::BIGINT AS exact_matches,
       count(*) FILTER (WHERE NOT is_exact AND is_loose)::BIGINT AS loose_matches,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT is_exact AND NOT is_loose)::BIGINT AS unmatched
FROM r
