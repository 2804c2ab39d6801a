-- The leakage-free features of every fraud-bearing log row.
SELECT txn_id, amount, txn_type, step,
       (step % 24 + 24) % 24 AS hour_of_day,
       CAST(hour_of_day BETWEEN 2 AND 6 AS INTEGER) AS is_night,
       is_fraud
FROM wallet_txns
WHERE txn_type IN ('TRANSFER', 'CASH_OUT')
