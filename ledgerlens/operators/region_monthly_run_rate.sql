-- Monthly Debit spend and transacting customers per owner region, with the month share.
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit'),
     a AS (SELECT DISTINCT * FROM bank_accounts),
g AS (SELECT c.region, strftime(t.transaction_date, '%Y-%m') AS month,
             count(DISTINCT c.customer_id) AS transacting_customers, count(*) AS debit_count,
             sum(t.amount) AS amt
      FROM t JOIN a ON t.account_id = a.account_id
      JOIN bank_customers c ON a.customer_id = c.customer_id
      GROUP BY 1, 2),
w AS (SELECT *, sum(amt) OVER (PARTITION BY month) AS total FROM g)
SELECT region, month, transacting_customers, debit_count,
       CAST(amt AS DECIMAL(25,2)) AS debit_amount,
       CAST(sign(amt) * sign(total)
            * ((2 * abs(CAST(amt * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS region_share_pct
FROM w ORDER BY month, region NULLS FIRST
