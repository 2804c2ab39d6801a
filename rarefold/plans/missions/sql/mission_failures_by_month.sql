-- The failed drone ship landings of 2015.
SELECT mission_id, launch_date[6:7] AS launch_month, landing_outcome, booster_version, launch_site
FROM mission_log
WHERE landing_outcome = 'Failure (drone ship)' AND starts_with(launch_date, '2015')
