-- Outcome and first failed rule per distinct transaction id.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
k AS (SELECT DISTINCT account_id FROM bank_accounts WHERE account_id IS NOT NULL),
r AS (
  SELECT t.transaction_id,
         CASE WHEN t.transaction_id IS NULL OR t.account_id IS NULL OR t.transaction_type IS NULL
                   OR t.transaction_category IS NULL OR t.amount IS NULL OR t.transaction_date IS NULL
              THEN 'not_null'
              WHEN length(t.transaction_category) > 50 THEN 'length'
              WHEN t.transaction_type NOT IN ('Credit', 'Debit') THEN 'enum'
              WHEN k.account_id IS NULL THEN 'foreign_key' END AS rule
  FROM t LEFT JOIN k ON t.account_id = k.account_id)
SELECT transaction_id, CASE WHEN rule IS NULL THEN 'accepted' ELSE 'quarantined' END AS outcome, rule
FROM r
