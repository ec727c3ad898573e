-- Accounts and balances by region, city, type and status, with every subtotal.
WITH a AS (SELECT DISTINCT * FROM bank_accounts),
r AS (SELECT region, city, account_type, account_status, a.account_id, balance
      FROM a LEFT JOIN bank_customers c ON a.customer_id = c.customer_id)
SELECT concat_ws(',', CASE grouping(region) WHEN 0 THEN 'region' END, CASE grouping(city) WHEN 0 THEN 'city' END,
                 CASE grouping(account_type) WHEN 0 THEN 'account_type' END,
                 CASE grouping(account_status) WHEN 0 THEN 'account_status' END) AS grouped_by,
       region, city, account_type, account_status, count(*) AS total_accounts,
       coalesce(sum(balance), 0) AS total_balance
FROM r GROUP BY CUBE (region, city, account_type, account_status)
