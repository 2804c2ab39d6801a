-- The numeric features as z-scores.
WITH numbers AS (
    SELECT flight_number AS id,
           CAST(COLUMNS(['flight_number', 'payload_mass', 'flights', 'grid_fins', 'reused', 'legs',
                         'block', 'reused_count']) AS DOUBLE)
    FROM flight_records
)
SELECT id AS flight_number,
       (COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (id))) OVER (), 0), 'inf') AS "z_\0"
FROM numbers
