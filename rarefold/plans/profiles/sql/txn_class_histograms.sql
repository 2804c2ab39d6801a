-- Step and amount in 200 equal bins per class.
WITH cells AS (
    SELECT unnest(['step', 'amount']) AS column_name, is_fraud,
           unnest([CAST(step AS DOUBLE), CAST(amount AS DOUBLE)]) AS v
    FROM wallet_txns WHERE is_fraud IN (0, 1)
), ranges AS (
    SELECT column_name, is_fraud, if(min(v) = max(v), 0.5, 0) AS margin,
           min(v) - margin AS lo, max(v) + margin AS hi, count(v) AS total
    FROM cells WHERE v IS NOT NULL GROUP BY column_name, is_fraud
), counts AS (
    SELECT column_name, is_fraud, least(floor((v - lo) * 200 / (hi - lo)), 199) AS own_bin,
           count(*) AS found
    FROM cells JOIN ranges USING (column_name, is_fraud) WHERE v IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, CAST(own_bin AS INTEGER) AS bin_no, coalesce(found, 0) AS n
    FROM (SELECT ranges.*, range AS own_bin FROM ranges, range(200))
    LEFT JOIN counts USING (column_name, is_fraud, own_bin)
)
SELECT column_name, is_fraud, bin_no, lo + bin_no * (hi - lo) / 200 AS bin_low,
       n, n / total AS fraction, n / total / ((hi - lo) / 200) AS density
FROM bins
