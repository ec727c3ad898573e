-- Accounts without a stored customer and transactions without a stored account.
SELECT DISTINCT 'accounts' AS table_name, account_id AS row_key, customer_id AS missing_parent_key
FROM bank_accounts WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers)
UNION ALL
SELECT DISTINCT 'transactions', transaction_id, account_id
FROM bank_transactions WHERE account_id NOT IN (SELECT account_id FROM bank_accounts)
