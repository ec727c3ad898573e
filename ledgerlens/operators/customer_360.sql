-- One wide row per customer: holdings, deposits, flows, segment and worst churn tier.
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
  FROM m),
seg AS (
  SELECT customer_id, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                 WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk Customers'
                 WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating/Dormant'
                 ELSE 'Regular' END AS segmentation_status
  FROM s),
hold AS (SELECT customer_id, count(*) AS total_accounts,
                count(*) FILTER (WHERE account_status = 'Active') AS active_accounts,
                coalesce(sum(balance) FILTER (WHERE account_status = 'Active'), 0) AS active_balance
         FROM a GROUP BY customer_id),
flow AS (SELECT a.customer_id,
                coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Debit'), 0) AS spend,
                coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Credit'), 0) AS inflow
         FROM t JOIN a ON t.account_id = a.account_id GROUP BY a.customer_id),
last AS (SELECT account_id, max(transaction_date) AS d FROM bank_transactions GROUP BY account_id),
tier AS (
  SELECT a.customer_id,
         max(CASE WHEN coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) > 180
                       AND a.balance > 50000 THEN 3
                  WHEN coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) > 90
                       AND coalesce(date_diff('day', CAST(last.d AS DATE), DATE '2027-01-01'), 99999) <= 180 THEN 2
                  ELSE 1 END) AS sev
  FROM a LEFT JOIN last ON a.account_id = last.account_id
  WHERE a.account_status = 'Active' GROUP BY a.customer_id)
SELECT c.customer_id,
       coalesce(hold.total_accounts, 0) AS total_accounts,
       coalesce(hold.active_accounts, 0) AS active_accounts,
       CAST(coalesce(hold.active_balance, 0) AS DECIMAL(25,2)) AS active_balance,
       CAST(coalesce(flow.spend, 0) AS DECIMAL(25,2)) AS total_spend,
       CAST(coalesce(flow.inflow, 0) AS DECIMAL(25,2)) AS total_inflow,
       seg.segmentation_status,
       CASE tier.sev WHEN 3 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' WHEN 1 THEN 'Low Risk' END
         AS worst_risk_tier,
       coalesce(hold.active_balance, 0) > 100000 AS is_hnwi
FROM bank_customers c
LEFT JOIN hold ON hold.customer_id = c.customer_id
LEFT JOIN flow ON flow.customer_id = c.customer_id
LEFT JOIN seg ON seg.customer_id = c.customer_id
LEFT JOIN tier ON tier.customer_id = c.customer_id
