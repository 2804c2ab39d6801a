-- The first and last missions from one range of sites.
WITH flown AS (
    SELECT mission_id, launch_date, booster_version, launch_site, payload_mass_kg, customer_name,
           mission_outcome, landing_outcome
    FROM mission_log
    WHERE launch_date IS NOT NULL AND launch_site ILIKE 'KOR%'
)
(SELECT 'head' AS side, * FROM flown ORDER BY mission_id LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM flown ORDER BY mission_id DESC LIMIT 10)
