-- Boosters that share the payload record.
SELECT mission_id, booster_version, payload_mass_kg
FROM mission_log
WHERE launch_date IS NOT NULL
QUALIFY payload_mass_kg = max(payload_mass_kg) OVER ()
