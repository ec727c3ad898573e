-- Rows and money totals of the cleaned account and transaction tables.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
t AS (SELECT DISTINCT * FROM bank_transactions),
r AS (SELECT *, min(transaction_id) OVER (PARTITION BY account_id, transaction_date, amount) AS kept FROM t)
SELECT 'accounts' AS table_name, count(*) AS total_rows,
       CAST(coalesce(sum(coalesce(balance, 0)), 0) AS DECIMAL(25,2)) AS total_amount FROM a
UNION ALL
SELECT 'transactions', count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2))
FROM r WHERE transaction_id = kept
