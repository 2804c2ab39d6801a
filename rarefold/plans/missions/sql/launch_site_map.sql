-- Position and landing record of each site.
SELECT launch_site,
       first(latitude ORDER BY mission_id) FILTER (latitude IS NOT NULL) AS latitude,
       first(longitude ORDER BY mission_id) FILTER (longitude IS NOT NULL) AS longitude,
       count(*) AS launches,
       count(*) FILTER (landed = 1) AS successes,
       count(*) FILTER (landed = 0) AS failures,
       avg(landed) AS success_rate
FROM mission_log
WHERE launch_site IS NOT NULL
GROUP BY launch_site
