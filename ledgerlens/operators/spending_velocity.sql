-- Debits in the 90 days ending 2027-01-01 per existing customer, with per-day rates.
WITH t AS (SELECT DISTINCT * FROM bank_transactions
           WHERE transaction_type = 'Debit'
             AND CAST(transaction_date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 89 DAY
                                                    AND DATE '2027-01-01'),
     a AS (SELECT DISTINCT * FROM bank_accounts),
g AS (SELECT c.customer_id, count(*) AS n, sum(t.amount) AS amt
      FROM t JOIN a ON t.account_id = a.account_id
      JOIN bank_customers c ON a.customer_id = c.customer_id
      GROUP BY c.customer_id)
SELECT customer_id, n AS debit_count, CAST(amt AS DECIMAL(25,2)) AS debit_amount,
       CAST((2 * CAST(n AS HUGEINT) * 100 + 90) // 180 AS DECIMAL(38,0)) * 0.01 AS debits_per_day,
       CAST(sign(amt) * ((2 * abs(CAST(amt * 100 AS HUGEINT)) + 90) // 180) AS DECIMAL(38,0)) * 0.01
         AS amount_per_day
FROM g
