-- The fraud rate per hour of the daily cycle.
SELECT (step % 24 + 24) % 24 AS hour_of_day,
       count(*) AS total_transactions,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       CAST(100 * fraud_count / total_transactions AS DECIMAL(18, 4)) AS fraud_pct
FROM wallet_txns
GROUP BY hour_of_day
