-- Per stored city, every customer whose Debit total equals the city's largest.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
s AS (
  SELECT c.customer_id, c.city, c.first_name || ' ' || c.last_name AS customer_name,
         sum(t.amount) AS spend
  FROM t JOIN a ON t.account_id = a.account_id
  JOIN bank_customers c ON a.customer_id = c.customer_id
  WHERE t.transaction_type = 'Debit'
  GROUP BY c.customer_id, c.city, c.first_name, c.last_name),
r AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY spend DESC) AS rk FROM s)
SELECT city, customer_name, CAST(spend AS DECIMAL(25,2)) AS total_spend_amount
FROM r WHERE rk = 1
ORDER BY total_spend_amount DESC, city NULLS FIRST, customer_name
