-- The default rate on either side of each cutoff.
WITH cells AS (
    SELECT defaulted,
           unnest(['utilization', 'late_30', 'debt_ratio', 'income', 'late_90', 'property_loans',
                   'late_60']) AS column_name,
           unnest([utilization, late_30, debt_ratio, income, late_90, property_loans,
                   late_60]) AS v,
           CAST(unnest([4, 24, 2, 20000, 10, 10, 15]) AS DOUBLE) AS cutoff
    FROM borrowers
)
SELECT column_name, cutoff, count(*) FILTER (v > cutoff) AS outliers,
       avg(defaulted) FILTER (v <= cutoff) AS normal_rate,
       avg(defaulted) FILTER (v > cutoff) AS outlier_rate,
       outlier_rate / nullif(avg(defaulted), 0) AS lift
FROM cells
GROUP BY column_name, cutoff
