-- The capped debt column in 60 equal bins, with and without income.
WITH cells AS (
    SELECT coalesce(income, 0) = 0 AS no_income, least(debt_ratio, if(no_income, 10000, 5)) AS v
    FROM borrowers WHERE debt_ratio IS NOT NULL
), ranges AS (
    SELECT no_income, if(min(v) = max(v), 0.5, 0) AS margin,
           min(v) - margin AS lo, max(v) + margin AS hi, count(v) AS total
    FROM cells WHERE v IS NOT NULL GROUP BY no_income
), counts AS (
    SELECT no_income, least(floor((v - lo) * 60 / (hi - lo)), 59) AS own_bin,
           count(*) AS found
    FROM cells JOIN ranges USING (no_income) WHERE v IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, CAST(own_bin AS INTEGER) AS bin_no, coalesce(found, 0) AS n
    FROM (SELECT ranges.*, range AS own_bin FROM ranges, range(60))
    LEFT JOIN counts USING (no_income, own_bin)
)
SELECT no_income, bin_no, lo + bin_no * (hi - lo) / 60 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 60 AS bin_high, n
FROM bins
