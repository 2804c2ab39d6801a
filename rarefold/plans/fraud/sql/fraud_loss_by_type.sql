-- Fraud by count and by money per transaction type.
SELECT txn_type,
       count(*) AS total_transactions,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       CAST(100 * fraud_count / total_transactions AS DECIMAL(18, 4)) AS fraud_pct,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sum(amount) FILTER (is_fraud = 1) AS DECIMAL(28, 2)) AS total_fraud_amount,
       CAST(100 * total_fraud_amount / nullif(total_amount, 0) AS DECIMAL(18, 4)) AS amount_loss_pct
FROM wallet_txns
GROUP BY txn_type
