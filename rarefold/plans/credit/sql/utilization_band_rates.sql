-- The default rate per band of utilization.
WITH bands AS (
    SELECT CAST(unnest([0, 1, 2, 5, 13]) AS BIGINT) AS band_low,
           CAST(unnest([1, 2, 5, 13, 1000000000]) AS BIGINT) AS band_high
)
SELECT band_low, band_high,
       count(*) FILTER (utilization > band_low AND utilization <= band_high) AS n,
       avg(defaulted) FILTER (utilization > band_low AND utilization <= band_high) AS default_rate,
       avg(defaulted) AS base_rate
FROM bands, borrowers
GROUP BY ALL
