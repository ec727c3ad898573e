-- Monthly Debit run-rate with transacting customers and growth on the previous month.
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit'),
     a AS (SELECT DISTINCT * FROM bank_accounts),
m AS (
  SELECT strftime(t.transaction_date, '%Y-%m') AS transaction_month,
         count(DISTINCT a.customer_id) AS cust, count(*) AS n, sum(t.amount) AS amt
  FROM t LEFT JOIN a ON t.account_id = a.account_id GROUP BY 1),
p AS (SELECT *, lag(amt) OVER (ORDER BY transaction_month) AS prev FROM m)
SELECT transaction_month, cust AS active_transacting_customers, n AS total_debit_transactions,
       CAST(amt AS DECIMAL(25,2)) AS total_monthly_amount,
       CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01
         AS avg_txn_size,
       CAST(prev AS DECIMAL(25,2)) AS previous_month_spend,
       CAST(sign(amt - prev) * sign(prev)
            * ((2 * abs(CAST((amt - prev) * 1000000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(prev * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS mom_spend_growth_pct
FROM p ORDER BY transaction_month
