-- Order lines attached to stores, with marketplace and country checked.
WITH d AS ({{store_directory}}),
l AS (SELECT x.*, d.store_name AS matched, d.shop_count, coalesce(d.bu_group, 'UNASSIGNED') AS team,
             d.shop_marketplace, d.shop_country
      FROM (SELECT DISTINCT ON (line_id) * FROM order_lines) x LEFT JOIN d ON d.store_name = x.store_name
      WHERE x.store_name IS NOT NULL)
SELECT store_name, count(*)::BIGINT AS line_count, coalesce(max(shop_count), 0)::BIGINT AS shop_count, max(team) AS team,
       count(*) FILTER (WHERE matched IS NOT NULL AND (marketplace IS DISTINCT FROM shop_marketplace
                               OR country IS DISTINCT FROM shop_country))::BIGINT AS mismatch_lines
FROM l GROUP BY store_name
