-- Versions that turned a Dormant account Active again, with the days it was dormant.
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
  FROM k WHERE opens OR op = 'delete'),
h AS (
  SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY rk, changed_at, change_id) AS INTEGER) AS version,
       account_status, balance, changed_at AS valid_from, valid_to
FROM v WHERE opens),
runs AS (
  SELECT *, account_status IS NOT DISTINCT FROM 'Dormant' AS dormant,
         coalesce(lag(account_status) OVER w = 'Dormant' AND lag(valid_to) OVER w = valid_from, false) AS after_dormant
  FROM h WINDOW w AS (PARTITION BY account_id ORDER BY version)),
firsts AS (SELECT account_id, version, valid_from FROM runs WHERE dormant AND NOT after_dormant),
woke AS (SELECT * FROM runs WHERE after_dormant AND account_status = 'Active')
SELECT woke.account_id, woke.valid_from AS reactivated_at, firsts.valid_from AS dormant_since,
       CAST(date_diff('day', CAST(firsts.valid_from AS DATE), CAST(woke.valid_from AS DATE)) AS INTEGER)
         AS days_dormant
FROM woke ASOF JOIN firsts ON woke.account_id = firsts.account_id AND woke.version > firsts.version
