-- Per stored city: customers, Active accounts, deposits, deposits per customer, share.
WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
g AS (
  SELECT c.city, count(DISTINCT c.customer_id) AS total_customers,
         count(a.account_id) AS total_active_accounts,
         coalesce(sum(a.balance), 0) AS dep
  FROM bank_customers c LEFT JOIN a ON a.customer_id = c.customer_id
  GROUP BY c.city),
w AS (SELECT *, sum(dep) OVER () AS total FROM g)
SELECT city, total_customers, total_active_accounts,
       CAST(dep AS DECIMAL(25,2)) AS total_regional_deposits,
       CAST(sign(dep) * ((2 * abs(CAST(dep * 100 AS HUGEINT)) + total_customers) // (2 * total_customers))
            AS DECIMAL(38,0)) * 0.01 AS avg_deposit_per_customer,
       CAST(sign(dep) * sign(total)
            * ((2 * abs(CAST(dep * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS pct_of_total_bank_deposits
FROM w
ORDER BY total_regional_deposits DESC, city NULLS FIRST
