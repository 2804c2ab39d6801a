-- Whether senders' balances add up, per label.
WITH gaps AS (
    SELECT is_fraud, abs(old_balance_orig - amount - new_balance_orig) AS gap
    FROM wallet_txns
    WHERE txn_type IN ('TRANSFER', 'CASH_OUT')
)
SELECT is_fraud,
       count(*) AS total_transactions,
       count(*) FILTER (gap = 0) AS orig_exact_match_count,
       count(*) FILTER (gap > 0) AS orig_mismatch_count,
       CAST(100 * orig_mismatch_count / total_transactions AS DECIMAL(5, 2)) AS orig_mismatch_pct,
       CAST(avg(nullif(gap, 0)) AS DECIMAL(24, 6))::DECIMAL(20, 2) AS avg_inconsistency_amount
FROM gaps
GROUP BY is_fraud
