-- The scatter chart as it opens and after one choice.
SELECT 'initial' AS request, mission_id, payload_mass_kg, landed, booster_category
FROM mission_log WHERE payload_mass_kg IS NOT NULL
UNION ALL
SELECT 'chosen', mission_id, payload_mass_kg, landed, booster_category
FROM mission_log WHERE launch_site = 'KORVA LP-7' AND payload_mass_kg BETWEEN 2000 AND 7000
