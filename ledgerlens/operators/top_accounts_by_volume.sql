-- Accounts with the largest gross volume and their credit/debit split.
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
