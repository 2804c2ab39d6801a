-- Exact quantiles of the balance errors, per label.
WITH gaps AS (
    SELECT is_fraud, abs(old_balance_orig - amount - new_balance_orig) AS gap
    FROM wallet_txns
    WHERE txn_type IN ('TRANSFER', 'CASH_OUT')
), mismatches AS (
    SELECT is_fraud, CAST(nullif(gap, 0) AS DECIMAL(24, 6)) AS gap FROM gaps
)
SELECT is_fraud,
       count(gap) AS total_mismatches,
       CAST(min(gap) AS DECIMAL(20, 2)) AS min_error,
       CAST(round(quantile_cont(gap, 0.25), 4) AS DECIMAL(20, 2)) AS p25_error,
       CAST(round(quantile_cont(gap, 0.5), 4) AS DECIMAL(20, 2)) AS median_error,
       CAST(round(quantile_cont(gap, 0.75), 4) AS DECIMAL(20, 2)) AS p75_error,
       CAST(round(quantile_cont(gap, 0.95), 4) AS DECIMAL(20, 2)) AS p95_error,
       CAST(max(gap) AS DECIMAL(20, 2)) AS max_error
FROM mismatches
GROUP BY is_fraud
