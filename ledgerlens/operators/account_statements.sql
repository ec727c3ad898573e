-- Credits and debits of known accounts with the balance after each, reckoned back from the stored balance.
WITH a AS (SELECT DISTINCT account_id, balance FROM bank_accounts),
t AS (SELECT DISTINCT transaction_id, account_id, transaction_date,
             CASE transaction_type WHEN 'Credit' THEN amount ELSE -amount END AS signed_amount
      FROM bank_transactions WHERE transaction_type IN ('Credit', 'Debit'))
SELECT account_id, strftime(transaction_date, '%Y-%m') AS statement_month,
       row_number() OVER (PARTITION BY account_id, strftime(transaction_date, '%Y-%m')
                          ORDER BY transaction_date, transaction_id) AS line_no,
       transaction_id, transaction_date, signed_amount,
       balance - coalesce(sum(signed_amount) OVER (
         PARTITION BY account_id ORDER BY transaction_date, transaction_id
         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance_after
FROM t JOIN a USING (account_id)
