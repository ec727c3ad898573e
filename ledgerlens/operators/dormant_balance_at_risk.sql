-- Active balance per region of accounts that were Dormant within 90 days before 2027.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
ch AS (SELECT DISTINCT * FROM account_updates WHERE changed_at < TIMESTAMP '2027-01-01'),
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
lastinsert AS (
  SELECT account_id, arg_max(customer_id, (changed_at, change_id)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id
  FROM ch WHERE op = 'insert' GROUP BY account_id),
risk AS (
  SELECT account_id, balance FROM h
  WHERE valid_to IS NULL AND account_status = 'Active' AND account_id IN (
    SELECT account_id FROM h WHERE account_status = 'Dormant'
      AND valid_to > TIMESTAMP '2027-01-01' - INTERVAL 2160 HOURS
      AND (valid_from IS NULL OR valid_to > valid_from)))
SELECT c.region, count(*) AS accounts_at_risk,
       CAST(coalesce(sum(r.balance), 0) AS DECIMAL(25,2)) AS balance_at_risk
FROM risk r LEFT JOIN lastinsert i ON i.account_id = r.account_id
LEFT JOIN a ON a.account_id = r.account_id
LEFT JOIN (SELECT DISTINCT customer_id, region FROM bank_customers) c
  ON c.customer_id = coalesce(i.customer_id, a.customer_id)
GROUP BY c.region
