-- Stored sheet rows as team, SKU, month (first day) and whole-number units.
WITH c AS ({{stored_cells}}),
r AS (SELECT batch_id, any_value(loaded_at) AS loaded_at, any_value(forecast_type) AS forecast_type, row_no,
             max(value) FILTER (WHERE column_name = '销售小组') AS team, max(value) FILTER (WHERE column_name = 'SKU') AS sku_no,
             trim(max(value) FILTER (WHERE column_name = '月份')) AS m,
             trim(max(value) FILTER (WHERE column_name = '预测销量')) AS u1, trim(max(value) FILTER (WHERE column_name = '预测数量')) AS u2
      FROM c GROUP BY batch_id, row_no),
p AS (SELECT *,
             date_trunc('month', coalesce(CASE WHEN regexp_full_match(m, '\d{4}-\d{2}-\d{2}') THEN try_strptime(m, '%Y-%m-%d') END,
                                          CASE WHEN regexp_full_match(m, '\d{4}-\d{2}') THEN try_strptime(m || '-01', '%Y-%m-%d') END))::DATE
               AS month,
             coalesce(CASE WHEN regexp_full_match(u1, '[+-]?\d+(\.0+)?') THEN TRY_CAST(regexp_replace(u1, '\.0+$', '') AS BIGINT) END,
                      CASE WHEN regexp_full_match(u2, '[+-]?\d+(\.0+)?') THEN TRY_CAST(regexp_replace(u2, '\.0+$', '') AS BIGINT) END)
               AS units
      FROM r)
SELECT batch_id, loaded_at, forecast_type, row_no, team, sku_no, month, units FROM p
WHERE team IS NOT NULL AND sku_no IS NOT NULL AND month IS NOT NULL
