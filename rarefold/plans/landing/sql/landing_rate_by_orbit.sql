-- The landing rate per orbit.
SELECT orbit, count(*) AS launches,
       launches - count(*) FILTER (
           outcome IN ('None None', 'None ASDS', 'False ASDS', 'False RTLS', 'False Ocean')
       ) AS landings,
       landings / launches AS landing_rate
FROM flight_records
WHERE orbit IS NOT NULL
GROUP BY orbit
