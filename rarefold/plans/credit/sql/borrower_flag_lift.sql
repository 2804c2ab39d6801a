-- The default rate with and without each code or gap.
WITH flags AS (
    SELECT defaulted, unnest(['late_sentinel', 'income_missing', 'dependents_missing']) AS flag,
           unnest([coalesce(late_90, 0) IN (96, 98), income IS NULL, dependents IS NULL]) AS raised
    FROM borrowers
)
SELECT flag, count(*) FILTER (raised) AS flagged, count(*) FILTER (NOT raised) AS unflagged,
       avg(defaulted) FILTER (raised) AS flagged_rate,
       avg(defaulted) FILTER (NOT raised) AS unflagged_rate,
       flagged_rate / nullif(avg(defaulted), 0) AS lift
FROM flags
GROUP BY flag
