-- The borrowers flagged, repaired and filled.
WITH repaired AS (
    SELECT * REPLACE (
               if(utilization > 13, 13, utilization) AS utilization,
               CAST(nullif(age, 0) AS DOUBLE) AS age,
               if(income <> 0, if(debt_ratio > 3, 3, debt_ratio), NULL) AS debt_ratio,
               if(late_30 IN (96, 98), max(late_30) FILTER (late_30 NOT IN (96, 98)) OVER (),
                  late_30) AS late_30,
               if(late_60 IN (96, 98), max(late_60) FILTER (late_60 NOT IN (96, 98)) OVER (),
                  late_60) AS late_60,
               if(late_90 IN (96, 98), max(late_90) FILTER (late_90 NOT IN (96, 98)) OVER (),
                  late_90) AS late_90,
               coalesce(dependents, 0) AS dependents),
           CAST(coalesce(raw.late_90, 0) IN (96, 98) AS INTEGER) AS late_sentinel,
           CAST(raw.income IS NULL AS INTEGER) AS income_missing,
           CAST(raw.dependents IS NULL AS INTEGER) AS dependents_missing,
           if(raw.income <> 0, 0, raw.debt_ratio) AS debt_amount
    FROM borrowers raw
), cleaned AS (
    SELECT * REPLACE (
               coalesce(age, median(age) OVER ()) AS age,
               coalesce(debt_ratio, median(debt_ratio) OVER ()) AS debt_ratio,
               coalesce(income, median(income) OVER ()) AS income)
    FROM repaired
)
SELECT * FROM cleaned
