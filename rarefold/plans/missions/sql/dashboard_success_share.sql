-- The pie chart for all sites and for each one.
WITH used AS (
    SELECT launch_site, landed FROM mission_log WHERE launch_site IS NOT NULL AND landed IS NOT NULL
)
SELECT 'all_sites' AS chart, launch_site, 1 AS landed,
       count(*) FILTER (used.landed = 1) AS launches,
       launches / nullif(sum(launches) OVER (), 0) AS share
FROM used GROUP BY launch_site
UNION ALL
SELECT 'one_site', launch_site, landed, count(*),
       count(*) / sum(count(*)) OVER (PARTITION BY launch_site)
FROM used GROUP BY launch_site, landed
