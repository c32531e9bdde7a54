-- Weekly aging totals per SKU with the change since the previous snapshot.
WITH ag AS (SELECT DISTINCT ON (snapshot_id) * FROM aging_snapshots),
d AS (SELECT sku_no, snapshot_date, sum(coalesce(inventory_qty, 0))::BIGINT AS inventory_qty,
             sum(coalesce(up_90_qty, 0))::BIGINT AS aged_90_qty, sum(coalesce(up_365_qty, 0))::BIGINT AS aged_365_qty
      FROM ag GROUP BY ALL)
SELECT sku_no, snapshot_date, inventory_qty, aged_90_qty, aged_365_qty,
       aged_365_qty - lag(aged_365_qty) OVER (PARTITION BY sku_no ORDER BY snapshot_date) AS change_365
FROM d
