-- Versions of each account's status and balance from the snapshot and the ordered change feed.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
ch AS (SELECT DISTINCT * FROM account_updates),
ev AS (
  SELECT account_id, 'base' AS op, account_status, balance, CAST(NULL AS TIMESTAMP) AS changed_at,
         0 AS rk, CAST(NULL AS BIGINT) AS change_id
  FROM a
  UNION ALL
  SELECT account_id, op, account_status, balance, changed_at, 1, change_id FROM ch),
p AS (
  SELECT *, last_value(CASE WHEN op IN ('base', 'insert', 'delete') THEN op END IGNORE NULLS)
              OVER (PARTITION BY account_id ORDER BY rk, changed_at, change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_id
  FROM ev),
k AS (
  SELECT *, op IN ('base', 'insert') OR (op = 'update' AND prev_id IN ('base', 'insert')) AS opens
  FROM p),
v AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY rk, changed_at, change_id) AS valid_to
  FROM k WHERE opens OR op = 'delete')
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY rk, changed_at, change_id) AS INTEGER) AS version,
       account_status, balance, changed_at AS valid_from, valid_to
FROM v WHERE opens
