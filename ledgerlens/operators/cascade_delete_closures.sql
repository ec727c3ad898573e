-- Stored rows removed and kept per table by closure requests, dependants included.
WITH gc AS (SELECT DISTINCT customer_id FROM closure_requests WHERE customer_id IS NOT NULL),
ga AS (SELECT account_id FROM closure_requests WHERE account_id IS NOT NULL
       UNION SELECT account_id FROM bank_accounts WHERE customer_id IN (SELECT customer_id FROM gc))
SELECT 'customers' AS table_name,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM gc)) AS rows_removed,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM gc)) AS rows_kept
FROM bank_customers
UNION ALL
SELECT 'accounts',
       count(*) FILTER (WHERE account_id IN (SELECT account_id FROM ga)),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM ga))
FROM bank_accounts
UNION ALL
SELECT 'transactions',
       count(*) FILTER (WHERE account_id IN (SELECT account_id FROM ga)),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM ga))
FROM bank_transactions
