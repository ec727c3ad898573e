-- Monthly totals by direction with running totals since the first month.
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
