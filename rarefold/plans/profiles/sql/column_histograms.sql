-- Every measure in 500 equal bins.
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
), ranges AS (
    SELECT table_name, column_name, if(min(v) = max(v), 0.5, 0) AS margin,
           min(v) - margin AS lo, max(v) + margin AS hi, count(v) AS total
    FROM cells WHERE v IS NOT NULL GROUP BY table_name, column_name
), counts AS (
    SELECT table_name, column_name, least(floor((v - lo) * 500 / (hi - lo)), 499) AS own_bin,
           count(*) AS found
    FROM cells JOIN ranges USING (table_name, column_name) WHERE v IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, CAST(own_bin AS INTEGER) AS bin_no, coalesce(found, 0) AS n
    FROM (SELECT ranges.*, range AS own_bin FROM ranges, range(500))
    LEFT JOIN counts USING (table_name, column_name, own_bin)
)
SELECT table_name, column_name, bin_no, lo + bin_no * (hi - lo) / 500 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 500 AS bin_high, n
FROM bins
