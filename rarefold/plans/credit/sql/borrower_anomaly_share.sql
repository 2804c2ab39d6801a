-- Values at or above each cutoff.
WITH cells AS (
    SELECT defaulted,
           unnest(['utilization', 'late_30', 'debt_ratio', 'income', 'late_90', 'property_loans',
                   'late_60']) AS column_name,
           unnest([utilization, late_30, debt_ratio, income, late_90, property_loans,
                   late_60]) AS v,
           CAST(unnest([4, 24, 2, 20000, 10, 10, 15]) AS DOUBLE) AS cutoff
    FROM borrowers
)
SELECT column_name, cutoff, count(v) AS non_null, count(*) FILTER (v >= cutoff) AS anomalies,
       anomalies / nullif(non_null, 0) AS anomaly_share
FROM cells
GROUP BY column_name, cutoff
