-- Per owner region: all, Active and Dormant accounts and the exact dormancy rate.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
g AS (
  SELECT c.region, count(*) AS total_accounts,
         count(*) FILTER (WHERE a.account_status = 'Active') AS active_accounts,
         count(*) FILTER (WHERE a.account_status = 'Dormant') AS dormant_account
  FROM a LEFT JOIN bank_customers c ON a.customer_id = c.customer_id
  GROUP BY c.region)
SELECT region, total_accounts, active_accounts, dormant_account,
       CAST((2 * 10000 * CAST(dormant_account AS HUGEINT) + total_accounts) // (2 * total_accounts)
            AS DECIMAL(38,0)) * 0.01 AS dormancy_rate_percentage
FROM g
ORDER BY total_accounts DESC, region NULLS FIRST
