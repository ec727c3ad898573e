-- Times when an account had no transaction for more than 90 days, up to the latest one of the table.
WITH d AS (SELECT DISTINCT account_id, transaction_date FROM bank_transactions),
n AS (SELECT *, lead(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS resumed_at FROM d)
SELECT account_id, transaction_date AS last_transaction_date,
       transaction_date + INTERVAL 2160 HOUR AS alert_at, resumed_at
FROM n
WHERE coalesce(resumed_at, (SELECT max(transaction_date) FROM d)) > transaction_date + INTERVAL 2160 HOUR
