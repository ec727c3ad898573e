-- Customers of each sign-up month who transact in each month of the ledger from then on.
WITH c AS (SELECT DISTINCT customer_id, date_trunc('month', created_at) AS cohort
           FROM bank_customers WHERE created_at IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_date)),
                                date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)) AS month
  FROM bank_transactions),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
active AS (
  SELECT c.cohort, date_trunc('month', t.transaction_date) AS month, count(DISTINCT c.customer_id) AS n
  FROM bank_transactions t JOIN bank_accounts a ON t.account_id = a.account_id
  JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month, strftime(m.month, '%Y-%m') AS activity_month,
       CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS months_since_signup,
       s.n AS cohort_customers, coalesce(x.n, 0) AS active_customers,
       CAST(round(CAST(100 * coalesce(x.n, 0) AS DECIMAL(18,0)) / s.n, 2) AS DECIMAL(38,2)) AS retention_pct
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN active x ON x.cohort = s.cohort AND x.month = m.month
