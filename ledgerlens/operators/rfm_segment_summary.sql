-- Customers, spend, share and mean scores per RFM segment.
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
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                 WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk Customers'
                 WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating/Dormant'
                 ELSE 'Regular' END AS segmentation_status
  FROM s),
g AS (SELECT segmentation_status, count(*) AS customers, sum(total_amount_spent) AS spent,
             sum(r_score) AS r, sum(f_score) AS f, sum(m_score) AS m FROM seg GROUP BY 1),
w AS (SELECT *, sum(customers) OVER () AS everyone FROM g)
SELECT segmentation_status, customers, CAST(spent AS DECIMAL(35,2)) AS total_spent,
       CAST((2 * CAST(customers AS HUGEINT) * 10000 + everyone) // (2 * everyone) AS DECIMAL(38,0)) * 0.01
         AS share_of_customers_pct,
       CAST((2 * CAST(r AS HUGEINT) * 100 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_r,
       CAST((2 * CAST(f AS HUGEINT) * 100 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_f,
       CAST((2 * CAST(m AS HUGEINT) * 100 + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_m
FROM w
