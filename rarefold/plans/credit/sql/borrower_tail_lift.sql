-- The default rate above each cutoff of two long tails.
WITH cells AS (
    SELECT 'debt_ratio' AS column_name, unnest([1, 100, 1000]) AS cutoff, debt_ratio AS v, defaulted
    FROM borrowers
    UNION ALL
    SELECT 'utilization', unnest([1, 2, 5, 13, 100, 1000]), utilization, defaulted FROM borrowers
)
SELECT column_name, cutoff, count(*) FILTER (v > cutoff) AS n,
       avg(defaulted) FILTER (v > cutoff) AS default_rate,
       default_rate / nullif(avg(defaulted), 0) AS lift
FROM cells
GROUP BY column_name, cutoff
