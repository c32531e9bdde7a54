-- One shop per store name: an active one first, then the smallest shop id.
SELECT store_name, count(*) AS shop_count,
       arg_min(bu_group, (CASE WHEN lower(trim(store_status)) = 'active' THEN 0 ELSE 1 END, shop_id)) AS bu_group,
       arg_min(marketplace, (CASE WHEN lower(trim(store_status)) = 'active' THEN 0 ELSE 1 END, shop_id)) AS shop_marketplace,
       arg_min(country, (CASE WHEN lower(trim(store_status)) = 'active' THEN 0 ELSE 1 END, shop_id)) AS shop_country
FROM shops WHERE store_name IS NOT NULL GROUP BY store_name
