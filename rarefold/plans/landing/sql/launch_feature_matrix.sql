-- The numeric cells and the raised indicators of every flight.
WITH numbers AS (
    SELECT flight_number, unnest(range(8)) AS feature_no,
           unnest(['flight_number', 'payload_mass', 'flights', 'grid_fins', 'reused', 'legs',
                   'block', 'reused_count']) AS feature,
           unnest([flight_number, payload_mass, flights, grid_fins::INTEGER, reused::INTEGER,
                   legs::INTEGER, block, reused_count]) AS feature_value
    FROM flight_records
), categories AS (
    SELECT flight_number, unnest(range(4)) AS owner_no,
           unnest(['orbit', 'launch_site', 'landing_pad', 'serial']) AS owner,
           unnest([orbit, launch_site, landing_pad, serial]) AS category
    FROM flight_records
)
SELECT * REPLACE (CAST(feature_no AS INTEGER) AS feature_no) FROM numbers
UNION ALL
SELECT flight_number, CAST(7 + dense_rank() OVER (ORDER BY owner_no, category) AS INTEGER),
       owner || '_' || category, 1
FROM categories WHERE category IS NOT NULL
