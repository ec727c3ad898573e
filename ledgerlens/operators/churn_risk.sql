-- Active accounts tiered by inactivity and balance, dense-ranked by balance per tier.
WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
x AS (
  SELECT a.account_id, a.customer_id, a.balance,
         CAST(coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) AS INTEGER)
           AS days_inactive
  FROM a LEFT JOIN last ON a.account_id = last.account_id),
y AS (
  SELECT *, CASE WHEN days_inactive > 180 AND balance > 50000 THEN 'High Risk'
                 WHEN days_inactive > 90 AND days_inactive <= 180 THEN 'Medium Risk'
                 ELSE 'Low Risk' END AS risk_tier
  FROM x)
SELECT account_id, customer_id, balance AS total_balance, days_inactive, risk_tier,
       CAST(dense_rank() OVER (PARTITION BY risk_tier ORDER BY balance DESC NULLS LAST) AS INTEGER)
         AS risk_rank
FROM y
ORDER BY risk_tier, risk_rank, account_id
