-- Counts of missing balances, orphans, exact replays and re-postings.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
t AS (SELECT DISTINCT * FROM bank_transactions),
r AS (SELECT *, min(transaction_id) OVER (PARTITION BY account_id, transaction_date, amount) AS kept FROM t)
SELECT 'null_balance' AS check_name, 'accounts' AS table_name, count(*) AS flagged_rows FROM a WHERE balance IS NULL
UNION ALL SELECT 'orphan_account', 'accounts', count(*) FROM a
  WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers)
UNION ALL SELECT 'orphan_transaction', 'transactions', count(*) FROM t
  WHERE account_id NOT IN (SELECT account_id FROM a)
UNION ALL SELECT 'exact_replay', 'accounts', (SELECT count(*) FROM bank_accounts) - (SELECT count(*) FROM a)
UNION ALL SELECT 'exact_replay', 'transactions', (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM t)
UNION ALL SELECT 'duplicate_transaction', 'transactions', count(*) FROM r WHERE transaction_id <> kept
