-- Rows held by each stored table after a full reload: the input row counts.
SELECT 'customers' AS table_name, count(*) AS total_rows FROM bank_customers
UNION ALL SELECT 'accounts', count(*) FROM bank_accounts
UNION ALL SELECT 'transactions', count(*) FROM bank_transactions
