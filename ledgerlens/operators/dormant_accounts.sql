-- Accounts of existing customers never used or idle more than 365 days before 2027-01-01.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
x AS (
  SELECT a.account_id, c.first_name || ' ' || c.last_name AS customer_name, a.account_type,
         a.balance, last.d AS last_transaction_date,
         CAST(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01') AS INTEGER) AS days_inactive
  FROM a JOIN bank_customers c ON a.customer_id = c.customer_id
  LEFT JOIN last ON a.account_id = last.account_id)
SELECT * FROM x
WHERE last_transaction_date IS NULL OR days_inactive > 365
ORDER BY days_inactive DESC NULLS LAST, account_id
