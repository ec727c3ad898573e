-- Debit total per existing customer over distinct transactions and accounts.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts)
SELECT c.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name,
       c.city,
       CAST(sum(t.amount) AS DECIMAL(25,2)) AS total_spend
FROM t
JOIN a ON t.account_id = a.account_id
JOIN bank_customers c ON a.customer_id = c.customer_id
WHERE t.transaction_type = 'Debit'
GROUP BY c.customer_id, c.first_name, c.last_name, c.city
ORDER BY total_spend DESC, c.customer_id
