-- Stored balance against net credit minus debit flow per account.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
     a AS (SELECT DISTINCT * FROM bank_accounts),
f AS (SELECT a.account_id, a.balance,
             coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Credit'), 0) AS cr,
             coalesce(sum(t.amount) FILTER (WHERE t.transaction_type = 'Debit'), 0) AS dr
      FROM a LEFT JOIN t ON t.account_id = a.account_id
      GROUP BY a.account_id, a.balance)
SELECT account_id, balance AS stored_balance,
       CAST(cr AS DECIMAL(25,2)) AS credits, CAST(dr AS DECIMAL(25,2)) AS debits,
       CAST(cr - dr AS DECIMAL(26,2)) AS net_flow,
       CAST(balance - (cr - dr) AS DECIMAL(27,2)) AS difference
FROM f
