-- Recency, frequency and monetary Debit value for every customer, as of 2027-01-01.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
d AS (
  SELECT a.customer_id, max(t.transaction_date) AS last, count(*) AS n, sum(t.amount) AS amt
  FROM t JOIN a ON t.account_id = a.account_id
  WHERE t.transaction_type = 'Debit'
  GROUP BY a.customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
       CAST(date_diff('day', CAST(d.last AS DATE), DATE '2027-01-01') AS INTEGER) AS recency_days,
       coalesce(d.n, 0) AS frequency,
       CAST(coalesce(d.amt, 0) AS DECIMAL(25,2)) AS total_amount_spent
FROM bank_customers c LEFT JOIN d ON c.customer_id = d.customer_id
