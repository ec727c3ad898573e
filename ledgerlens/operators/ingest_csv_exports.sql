-- Outcome and first failing reason of every non-empty, non-header export line.
WITH l AS (SELECT DISTINCT export_file, line_no, line FROM export_lines),
e AS (
  SELECT export_file, line_no,
         CASE WHEN export_file LIKE 'customers%' THEN 'customers'
              WHEN export_file LIKE 'accounts%' THEN 'accounts'
              WHEN export_file LIKE 'transactions%' THEN 'transactions' END AS entity,
         regexp_replace(line, '[ \r]+$', '') AS s0
  FROM l),
q AS (
  SELECT *, CASE WHEN length(s0) >= 2 AND s0 LIKE '"%' AND s0 LIKE '%"' THEN s0[2:length(s0)-1] ELSE s0 END AS s
  FROM e WHERE entity IS NOT NULL),
f AS (
  SELECT *, string_split(s, ',') AS p FROM q
  WHERE s <> '' AND s <> CASE entity
      WHEN 'customers' THEN 'customer_id,first_name,last_name,city,created_at'
      WHEN 'accounts' THEN 'account_id,customer_id,account_type,account_status,balance,opened_date'
      ELSE 'transaction_id,account_id,transaction_date,transaction_type,amount,description' END),
x AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]{1,18}') THEN TRY_CAST(p[1] AS BIGINT) END AS record_key,
    CASE WHEN len(p) <> CASE entity WHEN 'customers' THEN 5 ELSE 6 END THEN 'field_count'
         WHEN entity = 'customers' AND NOT (regexp_full_match(p[1], '[+-]?[0-9]{1,18}')
              AND regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(p[5], '%Y-%m-%d') IS NOT NULL) THEN 'parse'
         WHEN entity = 'accounts' AND NOT (regexp_full_match(p[1], '[+-]?[0-9]{1,18}')
              AND regexp_full_match(p[2], '[+-]?[0-9]{1,18}')
              AND regexp_full_match(p[5], '[+-]?[0-9]{1,13}(\.[0-9]{1,2})?')
              AND regexp_full_match(p[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(p[6], '%Y-%m-%d') IS NOT NULL) THEN 'parse'
         WHEN entity = 'transactions' AND NOT (regexp_full_match(p[1], '[+-]?[0-9]{1,18}')
              AND regexp_full_match(p[2], '[+-]?[0-9]{1,18}')
              AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(p[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
              AND regexp_full_match(p[5], '[+-]?[0-9]{1,13}(\.[0-9]{1,2})?')) THEN 'parse'
         WHEN entity = 'accounts' AND (p[3] NOT IN ('Savings', 'Checking', 'Fixed Deposit')
              OR p[4] NOT IN ('Active', 'Dormant', 'Closed')) THEN 'domain'
         WHEN entity = 'transactions' AND p[4] NOT IN ('Credit', 'Debit') THEN 'domain' END AS early
  FROM f),
d AS (
  SELECT *,
    CASE WHEN early IS NULL AND (
           (entity = 'customers' AND record_key IN (SELECT customer_id FROM bank_customers))
        OR (entity = 'accounts' AND record_key IN (SELECT account_id FROM bank_accounts))
        OR row_number() OVER (PARTITION BY entity, record_key, early IS NULL
                              ORDER BY export_file, line_no) > 1)
         THEN 'duplicate_key' END AS dup
  FROM x),
lc AS (SELECT record_key FROM d WHERE entity = 'customers' AND early IS NULL AND dup IS NULL),
kc AS (SELECT customer_id AS k FROM bank_customers UNION SELECT record_key FROM lc),
la AS (SELECT record_key FROM d WHERE entity = 'accounts' AND early IS NULL AND dup IS NULL
         AND TRY_CAST(p[2] AS BIGINT) IN (SELECT k FROM kc)),
ka AS (SELECT account_id AS k FROM bank_accounts UNION SELECT record_key FROM la),
r AS (
  SELECT export_file, line_no, entity, record_key,
    coalesce(early, dup,
      CASE WHEN entity = 'accounts' AND TRY_CAST(p[2] AS BIGINT) NOT IN (SELECT k FROM kc) THEN 'missing_parent'
           WHEN entity = 'transactions' AND TRY_CAST(p[2] AS BIGINT) NOT IN (SELECT k FROM ka) THEN 'missing_parent'
      END) AS reason
  FROM d)
SELECT export_file, line_no, entity, record_key,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS outcome, reason
FROM r
