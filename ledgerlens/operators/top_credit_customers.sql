-- Customers by Credit inflow: the first 20 rows with the global dense rank.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
s AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
         sum(t.amount) AS amt
  FROM t JOIN a ON t.account_id = a.account_id
  JOIN bank_customers c ON a.customer_id = c.customer_id
  WHERE t.transaction_type = 'Credit'
  GROUP BY c.customer_id, c.first_name, c.last_name, c.city)
SELECT customer_id, customer_name, city,
       CAST(amt AS DECIMAL(25,2)) AS total_transaction_amount,
       CAST(dense_rank() OVER (ORDER BY amt DESC) AS INTEGER) AS rnk
FROM s
ORDER BY amt DESC, customer_id
LIMIT 20
