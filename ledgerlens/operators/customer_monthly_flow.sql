-- Per owning customer and month: credits, debits, net flow and running net flow.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
g AS (
  SELECT a.customer_id, strftime(t.transaction_date, '%Y-%m') AS month,
         count(*) FILTER (WHERE t.transaction_type = 'Credit') AS credit_count,
         coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Credit'), 0) AS ca,
         count(*) FILTER (WHERE t.transaction_type = 'Debit') AS debit_count,
         coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Debit'), 0) AS da
  FROM t JOIN a ON t.account_id = a.account_id
  GROUP BY 1, 2)
SELECT customer_id, month, credit_count, CAST(ca AS DECIMAL(25,2)) AS credit_amount,
       debit_count, CAST(da AS DECIMAL(25,2)) AS debit_amount,
       CAST(ca - da AS DECIMAL(26,2)) AS net_flow,
       CAST(sum(ca - da) OVER (PARTITION BY customer_id ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(36,2))
         AS cumulative_net_flow
FROM g ORDER BY customer_id, month
