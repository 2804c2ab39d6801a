-- Moments and exact quartiles of every measure, overall and per class.
WITH payments AS (
    SELECT row_number() OVER () AS row_no, is_fraud AS own_class,
           CAST(COLUMNS(* EXCLUDE (txn_id, txn_type, name_orig, name_dest)) AS DOUBLE)
    FROM wallet_txns
), people AS (
    SELECT borrower_id AS row_no, defaulted AS own_class,
           CAST(COLUMNS(* EXCLUDE (borrower_id)) AS DOUBLE)
    FROM borrowers
), cells AS MATERIALIZED (
    SELECT 'wallet_txns' AS table_name, * FROM payments
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_no, own_class))))
    UNION ALL
    SELECT 'borrowers', * FROM people
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_no, own_class))))
), segmented AS (
    SELECT table_name, column_name, segment,
           if(segment IN ('all', CAST(own_class AS VARCHAR)), v, NULL) AS v
    FROM cells, unnest(['all', '0', '1']) segments(segment)
)
SELECT table_name, column_name, segment, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS minimum, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS maximum
FROM segmented
GROUP BY ALL
