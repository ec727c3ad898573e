-- Monthly count and exact sum of distinct Debit transactions.
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit')
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS debit_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS debit_amount
FROM t GROUP BY 1
