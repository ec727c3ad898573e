-- Rows each of the thirteen core reports writes.
SELECT 'customer_spend' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts)
  SELECT c.customer_id,
         c.first_name || ' ' || c.last_name AS customer_name,
         c.city,
         CAST(sum(t.amount) AS DECIMAL(25,2)) AS total_spend
  FROM t
  JOIN a ON t.account_id = a.account_id
  JOIN bank_customers c ON a.customer_id = c.customer_id
  WHERE t.transaction_type = 'Debit'
  GROUP BY c.customer_id, c.first_name, c.last_name, c.city
  ORDER BY total_spend DESC, c.customer_id
)) AS total_rows
UNION ALL
SELECT 'salary_trend' AS report_name, (SELECT count(*) FROM (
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
)) AS total_rows
UNION ALL
SELECT 'top_accounts_by_count' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts)
  SELECT a.account_id,
         c.first_name || ' ' || c.last_name AS account_holder,
         a.account_type,
         count(*) AS transaction_count
  FROM t
  JOIN a ON t.account_id = a.account_id
  JOIN bank_customers c ON a.customer_id = c.customer_id
  GROUP BY a.account_id, c.first_name, c.last_name, a.account_type
  ORDER BY transaction_count DESC, a.account_id
  LIMIT 10
)) AS total_rows
UNION ALL
SELECT 'top_accounts_by_volume' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  g AS (
    SELECT a.account_id,
           c.first_name || ' ' || c.last_name AS account_holder,
           a.account_type,
           count(*) AS transactions_count,
           sum(t.amount) AS gross,
           count(*) FILTER (WHERE t.transaction_type = 'Credit') AS credit_count,
           count(*) FILTER (WHERE t.transaction_type = 'Debit') AS debit_count,
           coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Credit'), 0) AS credit_volume,
           coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Debit'), 0) AS debit_volume
    FROM t
    JOIN a ON t.account_id = a.account_id
    JOIN bank_customers c ON a.customer_id = c.customer_id
    GROUP BY a.account_id, c.first_name, c.last_name, a.account_type)
  SELECT account_id, account_holder, account_type, transactions_count,
         CAST(gross AS DECIMAL(25,2)) AS gross_transaction_volume,
         CAST(sign(gross) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + transactions_count)
              // (2 * transactions_count)) AS DECIMAL(38,0)) * 0.01 AS avg_transaction_volume,
         credit_count, debit_count,
         CAST(credit_volume AS DECIMAL(25,2)) AS total_credit_volume,
         CAST(debit_volume AS DECIMAL(25,2)) AS total_debit_volume
  FROM g
  ORDER BY gross DESC, account_id
  LIMIT 10
)) AS total_rows
UNION ALL
SELECT 'monthly_breakdown' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
  m AS (
    SELECT strftime(transaction_date, '%Y-%m') AS trans_month,
           count(*) AS n,
           sum(amount) AS vol,
           count(*) FILTER (WHERE transaction_type = 'Credit') AS nc,
           coalesce(sum(amount) FILTER (WHERE transaction_type = 'Credit'), 0) AS vc,
           count(*) FILTER (WHERE transaction_type = 'Debit') AS nd,
           coalesce(sum(amount) FILTER (WHERE transaction_type = 'Debit'), 0) AS vd
    FROM t GROUP BY 1)
  SELECT trans_month,
         n AS total_transactions_count,
         CAST(vol AS DECIMAL(25,2)) AS total_volume,
         CAST(vc AS DECIMAL(25,2)) AS volume_of_credit_transactions,
         CAST(vd AS DECIMAL(25,2)) AS volume_of_debit_transactions,
         CAST(sum(n) OVER w AS BIGINT) AS running_count_of_transaction,
         CAST(sum(vol) OVER w AS DECIMAL(35,2)) AS running_sum_of_total_volume,
         CAST(sum(nc) OVER w AS BIGINT) AS running_count_of_credit_transaction,
         CAST(sum(vc) OVER w AS DECIMAL(35,2)) AS running_sum_of_credit_transaction,
         CAST(sum(nd) OVER w AS BIGINT) AS running_count_of_debit_transaction,
         CAST(sum(vd) OVER w AS DECIMAL(35,2)) AS running_sum_of_debit_transaction
  FROM m
  WINDOW w AS (ORDER BY trans_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ORDER BY trans_month
)) AS total_rows
UNION ALL
SELECT 'yoy_growth' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
  y AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           count(*) AS total_transactions,
           sum(amount) AS amt
    FROM t GROUP BY 1),
  p AS (SELECT *, lag(amt) OVER (ORDER BY transaction_year) AS prev FROM y)
  SELECT transaction_year, total_transactions,
         CAST(amt AS DECIMAL(25,2)) AS total_transaction_amount,
         CAST(prev AS DECIMAL(25,2)) AS prev_yr_transaction_amount,
         CAST(CASE WHEN amt - prev > 0 THEN amt - prev END AS DECIMAL(26,2)) AS growth_amount,
         CAST(CASE WHEN amt - prev < 0 THEN prev - amt END AS DECIMAL(26,2)) AS decline_amount,
         CAST(sign(amt - prev) * sign(prev)
              * ((2 * abs(CAST((amt - prev) * 1000000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
                 // (2 * abs(nullif(CAST(prev * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
           AS yoy_growth_pct
  FROM p
  ORDER BY transaction_year
)) AS total_rows
UNION ALL
SELECT 'top_credit_customers' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  s AS (
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
           sum(t.amount) AS amt
    FROM t JOIN a ON t.account_id = a.account_id
    JOIN bank_customers c ON a.customer_id = c.customer_id
    WHERE t.transaction_type = 'Credit'
    GROUP BY c.customer_id, c.first_name, c.last_name, c.city)
  SELECT customer_id, customer_name, city,
         CAST(amt AS DECIMAL(25,2)) AS total_transaction_amount,
         CAST(dense_rank() OVER (ORDER BY amt DESC) AS INTEGER) AS rnk
  FROM s
  ORDER BY amt DESC, customer_id
  LIMIT 20
)) AS total_rows
UNION ALL
SELECT 'dormant_accounts' AS report_name, (SELECT count(*) FROM (
  WITH a AS (SELECT DISTINCT * FROM bank_accounts),
  last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
  x AS (
    SELECT a.account_id, c.first_name || ' ' || c.last_name AS customer_name, a.account_type,
           a.balance, last.d AS last_transaction_date,
           CAST(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01') AS INTEGER) AS days_inactive
    FROM a JOIN bank_customers c ON a.customer_id = c.customer_id
    LEFT JOIN last ON a.account_id = last.account_id)
  SELECT * FROM x
  WHERE last_transaction_date IS NULL OR days_inactive > 365
  ORDER BY days_inactive DESC NULLS LAST, account_id
)) AS total_rows
UNION ALL
SELECT 'single_product_customers' AS report_name, (SELECT count(*) FROM (
  WITH a AS (SELECT DISTINCT * FROM bank_accounts)
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
         count(*) AS total_account, max(a.account_type) AS current_account_type
  FROM bank_customers c JOIN a ON a.customer_id = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.city
  HAVING count(*) = 1
)) AS total_rows
UNION ALL
SELECT 'category_usage' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
  g AS (SELECT transaction_category, transaction_type, count(*) AS cnt, sum(amount) AS vol
        FROM t GROUP BY 1, 2)
  SELECT transaction_category, transaction_type, cnt,
         CAST(vol AS DECIMAL(25,2)) AS total_volume,
         CAST(sign(vol) * ((2 * abs(CAST(vol * 100 AS HUGEINT)) + cnt) // (2 * cnt)) AS DECIMAL(38,0)) * 0.01
           AS avg_transaction_size
  FROM g
  ORDER BY cnt DESC, transaction_category, transaction_type
)) AS total_rows
UNION ALL
SELECT 'city_performance' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  cust AS (SELECT city, region, count(*) AS total_customers FROM bank_customers GROUP BY 1, 2),
  act AS (
    SELECT c.city, c.region, count(*) AS n, sum(t.amount) AS vol
    FROM bank_customers c JOIN a ON a.customer_id = c.customer_id
    JOIN t ON t.account_id = a.account_id
    GROUP BY 1, 2)
  SELECT cust.city, cust.region, cust.total_customers,
         coalesce(act.n, 0) AS total_transactions,
         CAST(coalesce(act.vol, 0) AS DECIMAL(25,2)) AS total_transaction_volume
  FROM cust LEFT JOIN act
    ON cust.city IS NOT DISTINCT FROM act.city AND cust.region IS NOT DISTINCT FROM act.region
  ORDER BY total_transaction_volume DESC, cust.city, cust.region
)) AS total_rows
UNION ALL
SELECT 'region_engagement' AS report_name, (SELECT count(*) FROM (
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
  ORDER BY total_accounts DESC, region
)) AS total_rows
UNION ALL
SELECT 'top_spender_by_city' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  s AS (
    SELECT c.customer_id, c.city, c.first_name || ' ' || c.last_name AS customer_name,
           sum(t.amount) AS spend
    FROM t JOIN a ON t.account_id = a.account_id
    JOIN bank_customers c ON a.customer_id = c.customer_id
    WHERE t.transaction_type = 'Debit'
    GROUP BY c.customer_id, c.city, c.first_name, c.last_name),
  r AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY spend DESC) AS rk FROM s)
  SELECT city, customer_name, CAST(spend AS DECIMAL(25,2)) AS total_spend_amount
  FROM r WHERE rk = 1
  ORDER BY total_spend_amount DESC, city, customer_name
)) AS total_rows
