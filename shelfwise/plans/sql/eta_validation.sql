-- Expected-arrival text read as a real calendar date, or why it is not one.
WITH t AS (SELECT shipment_id, eat_date AS raw, trim(eat_date) AS s FROM inbound_shipments),
p AS (
  SELECT shipment_id, raw, s,
         coalesce(
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(s, '\d{4}/\d{2}/\d{2}') THEN try_strptime(s, '%Y/%m/%d') END,
           CASE WHEN regexp_full_match(s, '\d{8}') THEN try_strptime(s, '%Y%m%d') END)::DATE AS eta
  FROM t)
SELECT shipment_id, eta,
       CASE WHEN eta IS NOT NULL THEN NULL
            WHEN raw IS NULL OR s = '' THEN 'missing'
            WHEN lower(s) = 'tbd' THEN 'placeholder'
            ELSE 'invalid' END AS eta_issue
FROM p
