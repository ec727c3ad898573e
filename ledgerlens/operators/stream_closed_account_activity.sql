-- Transactions dated at or after the first request to close their account.
WITH q AS (
  SELECT account_id, requested_at FROM closure_requests WHERE account_id IS NOT NULL
  UNION ALL
  SELECT a.account_id, requested_at FROM closure_requests c JOIN bank_accounts a ON a.customer_id = c.customer_id),
f AS (SELECT account_id, min(requested_at) AS closed_at FROM q GROUP BY account_id)
SELECT DISTINCT transaction_id, account_id, transaction_type, amount, transaction_date, closed_at
FROM bank_transactions JOIN f USING (account_id) WHERE transaction_date >= closed_at
