-- Kind and gaps of every column.
WITH declared AS (
    SELECT 'wallet_txns' AS table_name, column_name, column_type,
           (SELECT count(*) FROM wallet_txns) AS row_count
    FROM (DESCRIBE wallet_txns)
    UNION ALL
    SELECT 'borrowers' AS table_name, column_name, column_type,
           (SELECT count(*) FROM borrowers) AS row_count
    FROM (DESCRIBE borrowers)
    UNION ALL
    SELECT 'flight_records' AS table_name, column_name, column_type,
           (SELECT count(*) FROM flight_records) AS row_count
    FROM (DESCRIBE flight_records)
), counted AS (
    SELECT 'wallet_txns' AS table_name, name AS column_name, value AS non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM wallet_txns) ON COLUMNS(*))
    UNION ALL
    SELECT 'borrowers' AS table_name, name AS column_name, value AS non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM borrowers) ON COLUMNS(*))
    UNION ALL
    SELECT 'flight_records' AS table_name, name AS column_name, value AS non_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM flight_records) ON COLUMNS(*))
)
SELECT table_name, column_name,
       CASE WHEN column_type LIKE '%INT%' THEN 'integer'
            WHEN column_type LIKE 'DECIMAL%' THEN 'decimal'
            WHEN column_type = 'DOUBLE' THEN 'float'
            WHEN column_type = 'VARCHAR' THEN 'text'
            ELSE lower(column_type) END AS kind,
       row_count, non_null, row_count - non_null AS "nulls",
       (row_count - non_null) / nullif(row_count, 0) AS null_share
FROM declared JOIN counted USING (table_name, column_name)
