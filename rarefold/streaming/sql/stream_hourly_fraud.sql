-- Totals per step and type, each transaction once.
SELECT step, txn_type, count(*) AS total_tx, count(*) FILTER (is_fraud = 1) AS fraud_tx,
       fraud_tx / total_tx AS fraud_rate,
       CAST(coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS DECIMAL(28, 2)) AS fraud_amount
FROM (SELECT DISTINCT * FROM wallet_txns)
GROUP BY step, txn_type
