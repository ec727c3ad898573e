-- Per Active account type: count, balance, balance per account and liquidity share.
WITH a AS (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active'),
g AS (SELECT account_type, count(*) AS n, sum(balance) AS bal FROM a GROUP BY 1),
w AS (SELECT *, sum(bal) OVER () AS total FROM g)
SELECT account_type, n AS total_active_accounts,
       CAST(bal AS DECIMAL(25,2)) AS total_portfolio_balance,
       CAST(sign(bal) * ((2 * abs(CAST(bal * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01
         AS avg_account_balance,
       CAST(sign(bal) * sign(total)
            * ((2 * abs(CAST(bal * 1000000 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(total * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS pct_of_total_liquidity
FROM w
ORDER BY total_portfolio_balance DESC NULLS LAST, account_type
