-- NULL count and share per column of the three bank tables.
WITH c AS (SELECT count(*) AS n,
                  count(*) - count(customer_id) AS customer_id, count(*) - count(first_name) AS first_name,
                  count(*) - count(last_name) AS last_name, count(*) - count(email) AS email,
                  count(*) - count(city) AS city, count(*) - count(region) AS region,
                  count(*) - count(created_at) AS created_at FROM bank_customers),
a AS (SELECT count(*) AS n,
             count(*) - count(account_id) AS account_id, count(*) - count(customer_id) AS customer_id,
             count(*) - count(account_type) AS account_type, count(*) - count(account_status) AS account_status,
             count(*) - count(balance) AS balance, count(*) - count(created_at) AS created_at FROM bank_accounts),
t AS (SELECT count(*) AS n,
             count(*) - count(transaction_id) AS transaction_id, count(*) - count(account_id) AS account_id,
             count(*) - count(transaction_type) AS transaction_type,
             count(*) - count(transaction_category) AS transaction_category,
             count(*) - count(amount) AS amount, count(*) - count(transaction_date) AS transaction_date
      FROM bank_transactions),
u AS (
  SELECT 'customers' AS table_name, n, unnest(['customer_id','first_name','last_name','email','city','region','created_at']) AS column_name,
         unnest([customer_id, first_name, last_name, email, city, region, created_at]) AS k FROM c
  UNION ALL
  SELECT 'accounts', n, unnest(['account_id','customer_id','account_type','account_status','balance','created_at']),
         unnest([account_id, customer_id, account_type, account_status, balance, created_at]) FROM a
  UNION ALL
  SELECT 'transactions', n, unnest(['transaction_id','account_id','transaction_type','transaction_category','amount','transaction_date']),
         unnest([transaction_id, account_id, transaction_type, transaction_category, amount, transaction_date]) FROM t)
SELECT table_name, column_name, n AS total_rows, k AS null_count,
       CAST((2 * CAST(k AS HUGEINT) * 10000 + n) // (2 * nullif(n, 0)) AS DECIMAL(38,0)) * 0.01 AS null_pct
FROM u
