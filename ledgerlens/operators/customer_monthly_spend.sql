-- Debits per owning customer and month on existing accounts.
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit'),
     a AS (SELECT DISTINCT * FROM bank_accounts)
SELECT a.customer_id, strftime(t.transaction_date, '%Y-%m') AS month,
       count(*) AS debit_count, CAST(sum(t.amount) AS DECIMAL(25,2)) AS debit_amount
FROM t JOIN a ON t.account_id = a.account_id
GROUP BY 1, 2
