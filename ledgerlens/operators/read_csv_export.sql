-- Transaction export lines parsed into canonical columns; bad values become NULL.
WITH l AS (SELECT DISTINCT export_file, line_no, line FROM export_lines WHERE export_file LIKE 'transactions%'),
c AS (SELECT export_file, line_no, regexp_replace(line, '[ \r]+$', '') AS s FROM l),
q AS (SELECT export_file, line_no,
             CASE WHEN length(s) >= 2 AND s LIKE '"%' AND s LIKE '%"' THEN s[2:length(s)-1] ELSE s END AS s FROM c),
f AS (SELECT export_file, line_no, string_split(s, ',') AS p FROM q
      WHERE s <> '' AND s <> 'transaction_id,account_id,transaction_date,transaction_type,amount,description')
SELECT export_file, line_no,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]{1,18}') THEN CAST(p[1] AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]{1,18}') THEN CAST(p[2] AS BIGINT) END AS account_id,
       p[4] AS transaction_type, p[6] AS transaction_category,
       CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(p[5] AS DECIMAL(15,2)) END AS amount,
       CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS transaction_date
FROM f WHERE len(p) = 6
