-- The old flag against the label on large transfers.
SELECT is_flagged, is_fraud, count(*) AS total_tx,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM wallet_txns
WHERE txn_type = 'TRANSFER' AND amount > 200000
GROUP BY ALL
