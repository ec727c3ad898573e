-- Active deposits per type at each month's end: all changes before the next month applied.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
ch AS (SELECT DISTINCT * FROM account_updates),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)),
                                INTERVAL 1 MONTH)) AS month FROM ch),
ids AS (SELECT month, account_id FROM months, (SELECT account_id FROM a UNION SELECT account_id FROM ch)),
l AS (
  SELECT month, account_id, max_by(ch, (changed_at, change_id)) AS l
  FROM months JOIN ch ON changed_at < month + INTERVAL 1 MONTH WHERE op <> 'update' GROUP BY ALL),
u AS (
  SELECT month, account_id, max_by(ch, (changed_at, change_id)) AS u
  FROM months JOIN ch ON changed_at < month + INTERVAL 1 MONTH WHERE op = 'update' GROUP BY ALL),
x AS (
  SELECT ids.month, a.account_id IS NOT NULL AS stored, a.account_type AS s_type, a.account_status AS s_status,
         a.balance AS s_balance, l.l, u.u,
         u.u IS NOT NULL AND (l.l IS NULL OR (u.u.changed_at, u.u.change_id) > (l.l.changed_at, l.l.change_id)) AS newer
  FROM ids LEFT JOIN a USING (account_id) LEFT JOIN l USING (month, account_id) LEFT JOIN u USING (month, account_id)),
y AS (
  SELECT month, CASE WHEN l IS NULL THEN s_type ELSE l.account_type END AS account_type,
         CASE WHEN newer THEN u.account_status WHEN l IS NULL THEN s_status ELSE l.account_status END AS status,
         CASE WHEN newer THEN u.balance WHEN l IS NULL THEN s_balance ELSE l.balance END AS balance
  FROM x WHERE CASE WHEN l IS NULL THEN stored ELSE l.op = 'insert' END),
g AS (
  SELECT strftime(month, '%Y-%m') AS month, account_type, count(*) AS active_accounts,
         CAST(coalesce(sum(balance), 0) AS DECIMAL(25,2)) AS deposits
  FROM y WHERE status = 'Active' GROUP BY ALL)
SELECT *, CAST(round(100 * deposits / nullif(sum(deposits) OVER (PARTITION BY month), 0), 2) AS DECIMAL(38,2))
            AS pct_of_deposits
FROM g
