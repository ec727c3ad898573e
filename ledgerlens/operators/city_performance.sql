-- Per stored (city, region): customers, transactions on their accounts and gross volume.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
cust AS (SELECT city, region, count(*) AS total_customers FROM bank_customers GROUP BY 1, 2),
act AS (
  SELECT c.city, c.region, count(*) AS n, sum(t.amount) AS vol
  FROM bank_customers c JOIN a ON a.customer_id = c.customer_id
  JOIN t ON t.account_id = a.account_id
  GROUP BY 1, 2)
SELECT cust.city, cust.region, cust.total_customers,
       coalesce(act.n, 0) AS total_transactions,
       CAST(coalesce(act.vol, 0) AS DECIMAL(25,2)) AS total_transaction_volume
FROM cust LEFT JOIN act
  ON cust.city IS NOT DISTINCT FROM act.city AND cust.region IS NOT DISTINCT FROM act.region
ORDER BY total_transaction_volume DESC, cust.city NULLS FIRST, cust.region NULLS FIRST
