-- Monthly salary credits: count, exact total and mean rounded half away from zero.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS salary_month,
         count(*) AS cnt,
         sum(amount) AS total
  FROM t
  WHERE transaction_type = 'Credit' AND transaction_category = 'Salary'
  GROUP BY 1)
SELECT salary_month,
       cnt AS salary_transactions_count,
       CAST(total AS DECIMAL(25,2)) AS total_salary_credited,
       CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + cnt) // (2 * cnt)) AS DECIMAL(38,0)) * 0.01
         AS avg_salary_amount
FROM m
ORDER BY salary_month DESC
