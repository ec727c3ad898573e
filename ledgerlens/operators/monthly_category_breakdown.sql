-- Monthly count and volume per exact (category, type).
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_category, transaction_type,
       count(*) AS cnt, CAST(sum(amount) AS DECIMAL(25,2)) AS total_volume
FROM t GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3
