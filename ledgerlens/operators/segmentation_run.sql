-- Rows each of the four customer-intelligence reports writes.
SELECT 'rfm_metrics' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  d AS (
    SELECT a.customer_id, max(t.transaction_date) AS last, count(*) AS n, sum(t.amount) AS amt
    FROM t JOIN a ON t.account_id = a.account_id
    WHERE t.transaction_type = 'Debit'
    GROUP BY a.customer_id)
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
         CAST(date_diff('day', CAST(d.last AS DATE), DATE '2027-01-01') AS INTEGER) AS recency_days,
         coalesce(d.n, 0) AS frequency,
         CAST(coalesce(d.amt, 0) AS DECIMAL(25,2)) AS total_amount_spent
  FROM bank_customers c LEFT JOIN d ON c.customer_id = d.customer_id
)) AS total_rows
UNION ALL
SELECT 'rfm_segments' AS report_name, (SELECT count(*) FROM (
  WITH t AS (SELECT DISTINCT * FROM bank_transactions),
       a AS (SELECT DISTINCT * FROM bank_accounts),
  d AS (
    SELECT a.customer_id, max(t.transaction_date) AS last, count(*) AS n, sum(t.amount) AS amt
    FROM t JOIN a ON t.account_id = a.account_id
    WHERE t.transaction_type = 'Debit'
    GROUP BY a.customer_id),
  m AS (
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city,
           CAST(coalesce(date_diff('day', CAST(d.last AS DATE), DATE '2027-01-01'), 9999) AS INTEGER)
             AS recency_days,
           coalesce(d.n, 0) AS frequency,
           CAST(coalesce(d.amt, 0) AS DECIMAL(25,2)) AS total_amount_spent
    FROM bank_customers c LEFT JOIN d ON c.customer_id = d.customer_id),
  s AS (
    SELECT *,
      CAST(ntile(5) OVER (ORDER BY recency_days DESC, frequency ASC, customer_id ASC) AS INTEGER) AS r_score,
      CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id ASC) AS INTEGER) AS f_score,
      CAST(ntile(5) OVER (ORDER BY total_amount_spent ASC, customer_id ASC) AS INTEGER) AS m_score
    FROM m)
  SELECT *,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk Customers'
         WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating/Dormant'
         ELSE 'Regular' END AS segmentation_status
  FROM s
  ORDER BY r_score DESC, m_score DESC, customer_id
)) AS total_rows
UNION ALL
SELECT 'mom_debit_growth' AS report_name, (SELECT count(*) FROM (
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
)) AS total_rows
UNION ALL
SELECT 'churn_risk' AS report_name, (SELECT count(*) FROM (
  WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
  last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
  x AS (
    SELECT a.account_id, a.customer_id, a.balance,
           CAST(coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) AS INTEGER)
             AS days_inactive
    FROM a LEFT JOIN last ON a.account_id = last.account_id),
  y AS (
    SELECT *, CASE WHEN days_inactive > 180 AND balance > 50000 THEN 'High Risk'
                   WHEN days_inactive > 90 AND days_inactive <= 180 THEN 'Medium Risk'
                   ELSE 'Low Risk' END AS risk_tier
    FROM x)
  SELECT account_id, customer_id, balance AS total_balance, days_inactive, risk_tier,
         CAST(dense_rank() OVER (PARTITION BY risk_tier ORDER BY balance DESC NULLS LAST) AS INTEGER)
           AS risk_rank
  FROM y
  ORDER BY risk_tier, risk_rank, account_id
)) AS total_rows
