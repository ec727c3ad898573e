-- Stored rows per bank table, exact repeats included.
SELECT 'customers' AS table_name, count(*) AS total_rows FROM bank_customers
UNION ALL SELECT 'accounts', count(*) FROM bank_accounts
UNION ALL SELECT 'transactions', count(*) FROM bank_transactions
