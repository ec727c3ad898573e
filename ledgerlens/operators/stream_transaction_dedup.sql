-- One row per transaction id, minus re-postings of an earlier (smaller) id.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
r AS (SELECT *, min(transaction_id) OVER (PARTITION BY account_id, transaction_date, amount) AS kept FROM t)
SELECT transaction_id, account_id, transaction_type, transaction_category, amount, transaction_date
FROM r WHERE transaction_id = kept
