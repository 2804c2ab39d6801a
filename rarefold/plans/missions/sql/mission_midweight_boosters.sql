-- Boosters that landed after a mid-weight payload.
SELECT mission_id, booster_version, payload_mass_kg
FROM mission_log
WHERE launch_date IS NOT NULL
  AND payload_mass_kg BETWEEN 4000 AND 6000
  AND lower(landing_outcome) = 'success'
