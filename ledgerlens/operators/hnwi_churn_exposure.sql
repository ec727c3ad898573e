-- Active balance per churn tier held by customers above 100000 of Active balance.
WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
rich AS (SELECT c.customer_id FROM a JOIN bank_customers c ON a.customer_id = c.customer_id
         GROUP BY c.customer_id HAVING sum(a.balance) > 100000),
last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
x AS (
  SELECT a.account_id, a.customer_id, a.balance,
         coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) AS days
  FROM a LEFT JOIN last ON a.account_id = last.account_id
  WHERE a.customer_id IN (SELECT customer_id FROM rich)),
y AS (SELECT *, CASE WHEN days > 180 AND balance > 50000 THEN 'High Risk'
                     WHEN days > 90 AND days <= 180 THEN 'Medium Risk'
                     ELSE 'Low Risk' END AS risk_tier FROM x)
SELECT risk_tier, count(DISTINCT customer_id) AS hnwi_customers, count(*) AS accounts,
       CAST(sum(balance) AS DECIMAL(25,2)) AS tier_balance
FROM y GROUP BY risk_tier ORDER BY risk_tier
