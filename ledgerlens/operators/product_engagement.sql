-- Customers with one versus several Active account types: mean transactions, idle share.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT DISTINCT a.* FROM bank_accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
      WHERE a.account_status = 'Active'),
acc AS (
  SELECT a.account_id, a.customer_id, a.account_type, count(t.transaction_id) AS n,
         max(t.transaction_date) AS last
  FROM a LEFT JOIN t ON t.account_id = a.account_id
  GROUP BY a.account_id, a.customer_id, a.account_type),
cust AS (
  SELECT customer_id,
         CASE WHEN count(DISTINCT account_type) = 1 THEN 'single' ELSE 'multi' END AS product_group,
         sum(n) AS txns, count(*) AS accounts,
         count(*) FILTER (WHERE last IS NULL
                          OR date_diff('day', CAST(last AS DATE), DATE '2027-01-01') > 90) AS idle
  FROM acc GROUP BY customer_id),
g AS (SELECT product_group, count(*) AS customers, sum(txns) AS txns, sum(accounts) AS accounts,
             sum(idle) AS idle FROM cust GROUP BY product_group)
SELECT product_group, customers,
       CAST((2 * CAST(txns AS HUGEINT) * 100 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01
         AS avg_transactions_per_customer,
       CAST((2 * CAST(idle AS HUGEINT) * 10000 + accounts) // (2 * accounts) AS DECIMAL(38,0)) * 0.01
         AS idle_account_pct
FROM g
