-- The one-number mission questions.
SELECT CAST(sum(payload_mass_kg) FILTER (customer_name ILIKE 'OVRA (CS%') AS BIGINT)
           AS customer_mass_kg,
       avg(payload_mass_kg) FILTER (booster_version ILIKE 'T7 v1.1%') AS booster_mean_kg,
       min(launch_date) FILTER (
           lower(landing_outcome) = 'success'
           AND launch_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS first_landing_date,
       count(*) FILTER (lower(mission_outcome) = 'success') AS successes,
       count(*) FILTER (mission_outcome ILIKE 'F%') AS failures
FROM mission_log
WHERE launch_date IS NOT NULL
