-- Customers by their RFM segment at the start of 2026 and at the start of 2027.
WITH days(day) AS (VALUES (DATE '2026-01-01'), (DATE '2027-01-01')),
t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit'),
a AS (SELECT DISTINCT account_id, customer_id FROM bank_accounts),
d AS (
  SELECT day, a.customer_id, max(t.transaction_date) AS last, count(*) AS n, sum(t.amount) AS amount
  FROM days JOIN t ON t.transaction_date < day JOIN a ON t.account_id = a.account_id GROUP BY ALL),
m AS (
  SELECT days.day, c.customer_id, coalesce(date_diff('day', CAST(d.last AS DATE), days.day), 9999) AS recency,
         coalesce(d.n, 0) AS n, coalesce(d.amount, 0) AS amount
  FROM bank_customers c CROSS JOIN days
  LEFT JOIN d ON d.customer_id = c.customer_id AND d.day = days.day),
s AS (
  SELECT day, customer_id, ntile(5) OVER (PARTITION BY day ORDER BY recency DESC, n, customer_id) AS r,
         ntile(5) OVER (PARTITION BY day ORDER BY n, customer_id) AS f,
         ntile(5) OVER (PARTITION BY day ORDER BY amount, customer_id) AS m
  FROM m),
labels AS (
  SELECT day, customer_id,
         CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
              WHEN r <= 2 AND (f >= 3 OR m >= 3) THEN 'At Risk Customers'
              WHEN r <= 2 AND f <= 2 THEN 'Hibernating/Dormant' ELSE 'Regular' END AS segment
  FROM s),
moves AS (
  SELECT x.segment AS from_segment, y.segment AS to_segment, count(*) AS customers
  FROM labels x JOIN labels y ON x.customer_id = y.customer_id
  WHERE x.day = DATE '2026-01-01' AND y.day = DATE '2027-01-01' GROUP BY ALL)
SELECT *, CAST(round(100.0 * customers / sum(customers) OVER (PARTITION BY from_segment), 2)
               AS DECIMAL(38,2)) AS pct_of_from_segment
FROM moves
