-- Account export lines cast to the account schema with defaults and canonical spelling.
WITH l AS (SELECT DISTINCT export_file, line_no, line FROM export_lines WHERE export_file LIKE 'accounts%'),
c AS (SELECT export_file, line_no, regexp_replace(line, '[ \r]+$', '') AS s FROM l),
q AS (SELECT export_file, line_no,
             CASE WHEN length(s) >= 2 AND s LIKE '"%' AND s LIKE '%"' THEN s[2:length(s)-1] ELSE s END AS s FROM c),
f AS (SELECT export_file, line_no, string_split(s, ',') AS p FROM q
      WHERE s <> '' AND s <> 'account_id,customer_id,account_type,account_status,balance,opened_date')
SELECT export_file, line_no,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]{1,18}') THEN CAST(p[1] AS BIGINT) END AS account_id,
       CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]{1,18}') THEN CAST(p[2] AS BIGINT) END AS customer_id,
       CASE WHEN p[3] = '' THEN NULL
            WHEN lower(p[3]) = 'savings' THEN 'Savings' WHEN lower(p[3]) = 'checking' THEN 'Checking'
            WHEN lower(p[3]) = 'fixed deposit' THEN 'Fixed Deposit' ELSE p[3] END AS account_type,
       CASE WHEN p[4] = '' THEN 'Active'
            WHEN lower(p[4]) = 'active' THEN 'Active' WHEN lower(p[4]) = 'dormant' THEN 'Dormant'
            WHEN lower(p[4]) = 'closed' THEN 'Closed' ELSE p[4] END AS account_status,
       CASE WHEN p[5] = '' THEN CAST(0 AS DECIMAL(15,2))
            WHEN regexp_full_match(p[5], '[+-]?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(p[5] AS DECIMAL(15,2)) END AS balance,
       CASE WHEN p[6] = '' THEN TIMESTAMP '2027-01-01 00:00:00'
            WHEN regexp_full_match(p[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[6], '%Y-%m-%d') AS TIMESTAMP) END
         AS created_at
FROM f WHERE len(p) = 6
