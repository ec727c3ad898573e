-- Raw transaction export columns against the canonical transaction schema.
WITH l AS (SELECT DISTINCT export_file, line_no, line FROM export_lines WHERE export_file LIKE 'transactions%'),
c AS (SELECT regexp_replace(line, '[ \r]+$', '') AS s FROM l),
q AS (SELECT CASE WHEN length(s) >= 2 AND s LIKE '"%' AND s LIKE '%"' THEN s[2:length(s)-1] ELSE s END AS s FROM c),
f AS (SELECT string_split(s, ',') AS p FROM q
      WHERE s <> '' AND s <> 'transaction_id,account_id,transaction_date,transaction_type,amount,description'
        AND len(string_split(s, ',')) = 6),
bad AS (
  SELECT count(*) FILTER (WHERE NOT regexp_full_match(p[1], '[+-]?[0-9]{1,18}')) AS transaction_id,
         count(*) FILTER (WHERE NOT regexp_full_match(p[2], '[+-]?[0-9]{1,18}')) AS account_id,
         count(*) FILTER (WHERE NOT (regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                     AND try_strptime(p[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS transaction_date,
         count(*) FILTER (WHERE NOT regexp_full_match(p[5], '[+-]?[0-9]{1,13}(\.[0-9]{1,2})?')) AS amount
  FROM f),
spec(column_name, expected_type, actual_type, status) AS (VALUES
  ('transaction_id', 'BIGINT', 'string', 'ok'),
  ('account_id', 'BIGINT', 'string', 'ok'),
  ('transaction_date', 'TIMESTAMP', 'string', 'ok'),
  ('transaction_type', 'STRING', 'string', 'ok'),
  ('amount', 'DECIMAL(15,2)', 'string', 'ok'),
  ('description', NULL, 'string', 'extra'),
  ('transaction_category', 'STRING', NULL, 'missing'))
SELECT column_name, expected_type, actual_type, status,
       CASE column_name WHEN 'transaction_id' THEN bad.transaction_id
                        WHEN 'account_id' THEN bad.account_id
                        WHEN 'transaction_date' THEN bad.transaction_date
                        WHEN 'amount' THEN bad.amount
                        WHEN 'transaction_type' THEN 0 END AS failed_casts
FROM spec, bad
