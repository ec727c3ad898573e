-- Each Debit category's share of monthly Debit spend and its change since its previous month.
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit'),
g AS (SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_category, sum(amount) AS amt
      FROM t GROUP BY 1, 2),
w AS (SELECT *, sum(amt) OVER (PARTITION BY month) AS total FROM g),
s AS (SELECT month, transaction_category, amt,
             CAST(sign(amt) * sign(total)
                  * ((2 * abs(CAST(amt * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
                     // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
               AS share_pct
      FROM w)
SELECT month, transaction_category, CAST(amt AS DECIMAL(25,2)) AS debit_amount, share_pct,
       lag(share_pct) OVER (PARTITION BY transaction_category ORDER BY month) AS previous_share_pct,
       CAST(share_pct - lag(share_pct) OVER (PARTITION BY transaction_category ORDER BY month)
            AS DECIMAL(38,2)) AS share_change_pts
FROM s ORDER BY month, transaction_category NULLS FIRST
