-- Per account seen in the feed: latest time, distinct transactions, credit and debit sums.
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT account_id, max(transaction_date) AS last_transaction_date, count(*) AS transaction_count,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0) AS DECIMAL(25,2)) AS credit_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0) AS DECIMAL(25,2)) AS debit_amount
FROM t GROUP BY account_id
