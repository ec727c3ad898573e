-- Existing customers owning exactly one distinct account.
WITH a AS (SELECT DISTINCT * FROM bank_accounts)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
       count(*) AS total_account, max(a.account_type) AS current_account_type
FROM bank_customers c JOIN a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.city
HAVING count(*) = 1
