-- Sites, orbits and outcomes by frequency.
SELECT column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS frequency_rank
FROM flight_records UNPIVOT (category FOR column_name IN (launch_site, orbit, outcome))
GROUP BY column_name, category
