-- The loaded ledger: one row per distinct transaction id with its canonical columns.
SELECT DISTINCT transaction_id, account_id, transaction_type, transaction_category, amount, transaction_date
FROM bank_transactions
