-- Re-postings: rows after the smallest id with the same account, time and amount.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
r AS (SELECT *, min(transaction_id) OVER (PARTITION BY account_id, transaction_date, amount) AS kept
      FROM t)
SELECT transaction_id, account_id, transaction_date, amount, kept AS kept_transaction_id
FROM r WHERE transaction_id <> kept
