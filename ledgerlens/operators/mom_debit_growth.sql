-- Monthly Debit volume against the previous month present.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
m AS (SELECT strftime(transaction_date, '%Y-%m') AS txn_month, sum(amount) AS cur
      FROM t WHERE transaction_type = 'Debit' GROUP BY 1),
p AS (SELECT *, lag(cur) OVER (ORDER BY txn_month) AS prev FROM m)
SELECT txn_month,
       CAST(cur AS DECIMAL(25,2)) AS current_month_volume,
       CAST(prev AS DECIMAL(25,2)) AS previous_month_volume,
       CAST(sign(cur - prev) * sign(prev)
            * ((2 * abs(CAST((cur - prev) * 1000000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(prev * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS mom_growth_percentage
FROM p ORDER BY txn_month
