-- Rows that a constrained load refuses, each with the first constraint that it breaks.
WITH c AS (
  SELECT DISTINCT *, CASE
      WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL OR city IS NULL OR region IS NULL THEN 'not_null'
      WHEN greatest(length(first_name), length(last_name), length(city), length(region)) > 50
           OR length(email) > 100 THEN 'length' END AS own
  FROM bank_customers),
cr AS (
  SELECT customer_id, coalesce(own, CASE WHEN customer_id > min(customer_id) FILTER (WHERE own IS NULL)
                                              OVER (PARTITION BY lower(email)) THEN 'unique' END) AS reason
  FROM c),
a AS (
  SELECT DISTINCT *, CASE
      WHEN customer_id IS NULL OR account_type IS NULL THEN 'not_null'
      WHEN account_type NOT IN ('Savings', 'Checking', 'Fixed Deposit')
           OR account_status NOT IN ('Active', 'Dormant', 'Closed') THEN 'enum' END AS own
  FROM bank_accounts),
ar AS (
  SELECT account_id, coalesce(own, CASE WHEN NOT EXISTS (
           SELECT 1 FROM cr WHERE cr.customer_id = a.customer_id AND cr.reason IS NULL) THEN 'foreign_key' END) AS reason
  FROM a),
t AS (
  SELECT DISTINCT *, CASE
      WHEN transaction_id IS NULL OR account_id IS NULL OR transaction_type IS NULL
           OR transaction_category IS NULL OR amount IS NULL OR transaction_date IS NULL THEN 'not_null'
      WHEN length(transaction_category) > 50 THEN 'length'
      WHEN transaction_type NOT IN ('Credit', 'Debit') THEN 'enum' END AS own
  FROM bank_transactions),
tr AS (
  SELECT transaction_id, coalesce(own, CASE WHEN NOT EXISTS (
           SELECT 1 FROM ar WHERE ar.account_id = t.account_id AND ar.reason IS NULL) THEN 'foreign_key' END) AS reason
  FROM t)
SELECT 'customers' AS table_name, customer_id AS row_key, reason FROM cr WHERE reason IS NOT NULL
UNION ALL
SELECT 'accounts', account_id, reason FROM ar WHERE reason IS NOT NULL
UNION ALL
SELECT 'transactions', transaction_id, reason FROM tr WHERE reason IS NOT NULL
