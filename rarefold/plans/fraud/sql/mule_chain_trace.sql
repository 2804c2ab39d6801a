-- Breadth-first search over all pairs of account and arrival step.
WITH RECURSIVE arrivals(account, step, hops) USING KEY (account, step) AS (
    SELECT DISTINCT name_dest, step, 0 FROM wallet_txns WHERE is_fraud = 1 AND name_dest IS NOT NULL
    UNION ALL
    SELECT DISTINCT t.name_dest, t.step, a.hops + 1
    FROM arrivals a
    JOIN wallet_txns t ON t.name_orig = a.account AND t.step >= a.step
    ANTI JOIN recurring.arrivals known ON known.account = t.name_dest AND known.step = t.step
    WHERE t.txn_type IN ('TRANSFER', 'CASH_OUT') AND t.name_dest IS NOT NULL
)
SELECT account, min(step) AS first_step, min(hops) AS min_hops
FROM arrivals
GROUP BY account
