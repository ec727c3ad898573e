-- Yearly totals with growth or decline against the previous year present.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
y AS (
  SELECT CAST(year(transaction_date) AS INTEGER) AS transaction_year,
         count(*) AS total_transactions,
         sum(amount) AS amt
  FROM t GROUP BY 1),
p AS (SELECT *, lag(amt) OVER (ORDER BY transaction_year) AS prev FROM y)
SELECT transaction_year, total_transactions,
       CAST(amt AS DECIMAL(25,2)) AS total_transaction_amount,
       CAST(prev AS DECIMAL(25,2)) AS prev_yr_transaction_amount,
       CAST(CASE WHEN amt - prev > 0 THEN amt - prev END AS DECIMAL(26,2)) AS growth_amount,
       CAST(CASE WHEN amt - prev < 0 THEN prev - amt END AS DECIMAL(26,2)) AS decline_amount,
       CAST(sign(amt - prev) * sign(prev)
            * ((2 * abs(CAST((amt - prev) * 1000000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
               // (2 * abs(nullif(CAST(prev * 100 AS HUGEINT), 0)))) AS DECIMAL(38,0)) * 0.01
         AS yoy_growth_pct
FROM p
ORDER BY transaction_year
