-- The distinct launch sites of dated missions.
SELECT DISTINCT launch_site
FROM mission_log
WHERE launch_date IS NOT NULL AND launch_site IS NOT NULL
