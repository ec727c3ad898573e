-- Every breach of not-null, length, domain, key, unique-email and foreign-key rules.
WITH cu AS (SELECT * FROM bank_customers), ac AS (SELECT * FROM bank_accounts), tr AS (SELECT * FROM bank_transactions),
b AS (
  SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, col AS column_name
  FROM (SELECT customer_id, unnest([CASE WHEN first_name IS NULL THEN 'first_name' END,
                                    CASE WHEN last_name IS NULL THEN 'last_name' END,
                                    CASE WHEN email IS NULL THEN 'email' END,
                                    CASE WHEN city IS NULL THEN 'city' END,
                                    CASE WHEN region IS NULL THEN 'region' END]) AS col FROM cu) WHERE col IS NOT NULL
  UNION ALL
  SELECT 'customers', customer_id, 'length', col
  FROM (SELECT customer_id, unnest([CASE WHEN length(first_name) > 50 THEN 'first_name' END,
                                    CASE WHEN length(last_name) > 50 THEN 'last_name' END,
                                    CASE WHEN length(city) > 50 THEN 'city' END,
                                    CASE WHEN length(region) > 50 THEN 'region' END,
                                    CASE WHEN length(email) > 100 THEN 'email' END]) AS col FROM cu) WHERE col IS NOT NULL
  UNION ALL
  SELECT 'accounts', account_id, 'not_null', 'customer_id' FROM ac WHERE customer_id IS NULL
  UNION ALL
  SELECT 'accounts', account_id, 'not_null', 'account_type' FROM ac WHERE account_type IS NULL
  UNION ALL
  SELECT 'accounts', account_id, 'enum', 'account_type' FROM ac
  WHERE account_type NOT IN ('Savings', 'Checking', 'Fixed Deposit')
  UNION ALL
  SELECT 'accounts', account_id, 'enum', 'account_status' FROM ac
  WHERE account_status NOT IN ('Active', 'Dormant', 'Closed')
  UNION ALL
  SELECT 'transactions', transaction_id, 'not_null', col
  FROM (SELECT transaction_id, unnest([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                                       CASE WHEN account_id IS NULL THEN 'account_id' END,
                                       CASE WHEN transaction_type IS NULL THEN 'transaction_type' END,
                                       CASE WHEN transaction_category IS NULL THEN 'transaction_category' END,
                                       CASE WHEN amount IS NULL THEN 'amount' END,
                                       CASE WHEN transaction_date IS NULL THEN 'transaction_date' END]) AS col FROM tr)
  WHERE col IS NOT NULL
  UNION ALL
  SELECT 'transactions', transaction_id, 'length', 'transaction_category' FROM tr WHERE length(transaction_category) > 50
  UNION ALL
  SELECT 'transactions', transaction_id, 'enum', 'transaction_type' FROM tr WHERE transaction_type NOT IN ('Credit', 'Debit')
  UNION ALL
  SELECT 'customers', customer_id, 'primary_key', 'customer_id' FROM cu GROUP BY customer_id HAVING count(*) > 1
  UNION ALL
  SELECT 'accounts', account_id, 'primary_key', 'account_id' FROM ac GROUP BY account_id HAVING count(*) > 1
  UNION ALL
  SELECT 'transactions', transaction_id, 'primary_key', 'transaction_id' FROM tr GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL
  SELECT 'customers', customer_id, 'unique', 'email' FROM cu
  WHERE lower(email) IN (SELECT lower(email) FROM cu GROUP BY lower(email) HAVING count(DISTINCT customer_id) > 1)
  UNION ALL
  SELECT 'accounts', account_id, 'foreign_key', 'customer_id' FROM ac
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cu WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'transactions', transaction_id, 'foreign_key', 'account_id' FROM tr
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM ac WHERE account_id IS NOT NULL))
SELECT DISTINCT * FROM b
