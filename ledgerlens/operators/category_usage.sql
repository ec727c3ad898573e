-- Count, volume and rounded mean per exact (category, type) pair.
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
g AS (SELECT transaction_category, transaction_type, count(*) AS cnt, sum(amount) AS vol
      FROM t GROUP BY 1, 2)
SELECT transaction_category, transaction_type, cnt,
       CAST(vol AS DECIMAL(25,2)) AS total_volume,
       CAST(sign(vol) * ((2 * abs(CAST(vol * 100 AS HUGEINT)) + cnt) // (2 * cnt)) AS DECIMAL(38,0)) * 0.01
         AS avg_transaction_size
FROM g
ORDER BY cnt DESC, transaction_category NULLS FIRST, transaction_type NULLS FIRST
