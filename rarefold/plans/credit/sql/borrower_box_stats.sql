-- Quartiles and whiskers per variable and class.
WITH cells AS (
    SELECT defaulted,
           unnest(['utilization', 'late_30', 'debt_ratio', 'income', 'late_90', 'property_loans',
                   'late_60']) AS column_name,
           unnest([utilization, late_30, debt_ratio, income, late_90, property_loans,
                   late_60]) AS v
    FROM borrowers
), boxes AS (
    SELECT column_name, defaulted, count(v) AS n, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM cells WHERE v IS NOT NULL GROUP BY ALL
)
SELECT column_name, defaulted, n,
       least(min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low, q1, median, q3,
       greatest(max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
FROM cells JOIN boxes USING (column_name, defaulted)
GROUP BY column_name, defaulted, n, q1, median, q3
