-- Pearson coefficients over the rows where both measures are known.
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
)
SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n,
       if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS correlation
FROM cells a JOIN cells b USING (table_name, row_no)
GROUP BY ALL
