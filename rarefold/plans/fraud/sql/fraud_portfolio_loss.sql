-- Stolen money against legitimate volume.
SELECT CAST(sum(amount) FILTER (is_fraud = 1) AS DECIMAL(28, 2)) AS total_fraud_loss,
       CAST(sum(amount) FILTER (is_fraud = 0) AS DECIMAL(28, 2)) AS total_legit_volume,
       CAST(100 * total_fraud_loss / nullif(total_legit_volume, 0) AS DECIMAL(18, 4))
           AS pct_lost_to_fraud
FROM wallet_txns
