-- Rows each of the five executive KPI reports writes.
SELECT 'bank_summary' AS report_name, (SELECT count(*) FROM (
  SELECT
    (SELECT count(DISTINCT customer_id) FROM bank_customers) AS total_customers,
    (SELECT count(DISTINCT account_id) FROM bank_accounts WHERE account_status = 'Active')
      AS total_active_accounts,
    (SELECT CAST(coalesce(sum(balance), 0) AS DECIMAL(25,2))
       FROM (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active')) AS total_bank_deposits,
    (SELECT count(DISTINCT transaction_id) FROM bank_transactions WHERE transaction_type = 'Debit')
      AS total_debit_transactions,
    (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2))
       FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit')) AS total_debit_volume
)) AS total_rows
UNION ALL
SELECT 'city_deposit_share' AS report_name, (SELECT count(*) FROM (
  WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
  g AS (
    SELECT c.city, count(DISTINCT c.customer_id) AS total_customers,
           count(a.account_id) AS total_active_accounts,
           coalesce(sum(a.balance), 0) AS dep
    FROM bank_customers c LEFT JOIN a ON a.customer_id = c.customer_id
    GROUP BY c.city),
  w AS (SELECT *, sum(dep) OVER () AS total FROM g)
  SELECT city, total_customers, total_active_accounts,
         CAST(dep AS DECIMAL(25,2)) AS total_regional_deposits,
         CAST(sign(dep) * ((2 * abs(CAST(dep * 100 AS HUGEINT)) + total_customers) // (2 * total_customers))
              AS DECIMAL(38,0)) * 0.01 AS avg_deposit_per_customer,
         CAST(sign(dep) * sign(total)
              * ((2 * abs(CAST(dep * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
                 // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
           AS pct_of_total_bank_deposits
  FROM w
  ORDER BY total_regional_deposits DESC, city
)) AS total_rows
UNION ALL
SELECT 'product_concentration' AS report_name, (SELECT count(*) FROM (
  WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
  g AS (SELECT account_type, count(*) AS n, sum(balance) AS bal FROM a GROUP BY 1),
  w AS (SELECT *, sum(bal) OVER () AS total FROM g)
  SELECT account_type, n AS total_active_accounts,
         CAST(bal AS DECIMAL(25,2)) AS total_portfolio_balance,
         CAST(sign(bal) * ((2 * abs(CAST(bal * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01
           AS avg_account_balance,
         CAST(sign(bal) * sign(total)
              * ((2 * abs(CAST(bal * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
                 // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
           AS pct_of_total_liquidity
  FROM w
  ORDER BY total_portfolio_balance DESC NULLS LAST, account_type
)) AS total_rows
UNION ALL
SELECT 'hnwi_concentration' AS report_name, (SELECT count(*) FROM (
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
)) AS total_rows
UNION ALL
SELECT 'monthly_run_rate' AS report_name, (SELECT count(*) FROM (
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
)) AS total_rows
