-- One-row summary: customers, Active accounts and deposits, Debit count and volume.
SELECT
  (SELECT count(DISTINCT customer_id) FROM bank_customers) AS total_customers,
  (SELECT count(DISTINCT account_id) FROM bank_accounts WHERE account_status = 'Active')
    AS total_active_accounts,
  (SELECT CAST(coalesce(sum(balance), 0) AS DECIMAL(25,2))
     FROM (SELECT DISTINCT * FROM bank_accounts WHERE account_status = 'Active')) AS total_bank_deposits,
  (SELECT count(DISTINCT transaction_id) FROM bank_transactions WHERE transaction_type = 'Debit')
    AS total_debit_transactions,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2))
     FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'Debit')) AS total_debit_volume
