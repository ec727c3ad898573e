-- Salary months per customer: their number, longest and last unbroken run, and months since the last.
WITH a AS (SELECT DISTINCT account_id, customer_id FROM bank_accounts),
m AS (
  SELECT DISTINCT a.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month
  FROM bank_transactions t JOIN a ON t.account_id = a.account_id
  WHERE t.transaction_type = 'Credit' AND t.transaction_category = 'Salary'
    AND t.transaction_date < TIMESTAMP '2027-01-01'),
starts AS (
  SELECT *, lag(month) OVER (PARTITION BY customer_id ORDER BY month)
              IS DISTINCT FROM CAST(month - INTERVAL 1 MONTH AS DATE) AS starts
  FROM m),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY month) AS run FROM starts),
runs AS (SELECT customer_id, run, count(*) AS n, max(month) AS last FROM numbered GROUP BY ALL)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS salary_months, max(n) AS longest_run,
       arg_max(n, last) AS last_run, strftime(max(last), '%Y-%m') AS last_salary_month,
       CAST(date_diff('month', max(last), DATE '2027-01-01') AS INTEGER) AS months_since_salary
FROM runs GROUP BY customer_id
