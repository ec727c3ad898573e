-- Customers whose summed Active balance is above 100000: count, deposits, share.
WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
s AS (SELECT c.customer_id, sum(a.balance) AS bal
      FROM a JOIN bank_customers c ON a.customer_id = c.customer_id GROUP BY c.customer_id),
g AS (SELECT count(*) FILTER (WHERE bal > 100000) AS k,
             coalesce(sum(bal) FILTER (WHERE bal > 100000), 0) AS hn,
             sum(bal) AS total FROM s)
SELECT k AS hnwi_customer_count,
       CAST(hn AS DECIMAL(35,2)) AS hnwi_total_deposits,
       CAST(total AS DECIMAL(35,2)) AS total_bank_deposits,
       CAST(sign(hn) * sign(total)
            * ((2 * abs(CAST(hn * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS hnwi_deposit_share_pct
FROM g
