-- Accounts with the most distinct transactions, ties by account id.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts)
SELECT a.account_id,
       c.first_name || ' ' || c.last_name AS account_holder,
       a.account_type,
       count(*) AS transaction_count
FROM t
JOIN a ON t.account_id = a.account_id
JOIN bank_customers c ON a.customer_id = c.customer_id
GROUP BY a.account_id, c.first_name, c.last_name, a.account_type
ORDER BY transaction_count DESC, a.account_id
LIMIT 10
