-- Launches per coordinate and colour.
SELECT latitude, longitude, if(landed = 1, 'green', 'red') AS marker_color, count(*) AS launches
FROM mission_log
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND landed IS NOT NULL
GROUP BY ALL
