-- Aged stock per SKU on its newest snapshot date.
WITH ag AS (SELECT DISTINCT ON (snapshot_id) * FROM aging_snapshots WHERE sku_no IS NOT NULL),
newest AS (SELECT sku_no, max(snapshot_date) AS d FROM ag GROUP BY sku_no)
SELECT a.sku_no, n.d AS aging_snapshot_date,
       sum(coalesce(up_90_qty, 0))::BIGINT AS aged_90_qty,
       sum(coalesce(up_120_qty, 0))::BIGINT AS aged_120_qty,
       sum(coalesce(up_365_qty, 0))::BIGINT AS aged_365_qty
FROM ag a JOIN newest n ON a.sku_no = n.sku_no AND a.snapshot_date = n.d
GROUP BY a.sku_no, n.d
