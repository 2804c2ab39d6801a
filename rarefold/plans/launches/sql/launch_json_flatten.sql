-- One flat row per launch object.
WITH arrays AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM launch_responses
    WHERE status_code = 200
), launches AS (
    SELECT response_id, fetched_at, unnest(elements) AS launch,
           CAST(unnest(range(len(elements))) AS INTEGER) AS element_no
    FROM arrays
)
SELECT response_id, element_no,
       CAST(launch ->> 'flight_number' AS BIGINT) AS flight_number,
       launch ->> 'name' AS name,
       launch ->> 'date_utc' AS date_utc,
       launch ->> 'rocket' AS rocket,
       launch ->> 'launchpad' AS launchpad,
       from_json(launch -> 'payloads', '["VARCHAR"]') AS payloads,
       from_json(launch -> 'cores', '[{"core": "VARCHAR", "flight": "INTEGER",
           "gridfins": "BOOLEAN", "reused": "BOOLEAN", "legs": "BOOLEAN", "landpad": "VARCHAR",
           "landing_success": "BOOLEAN", "landing_type": "VARCHAR"}]') AS cores,
       CAST(launch ->> '$.fairings.reused' AS BOOLEAN) AS fairings_reused,
       CAST(launch ->> '$.fairings.recovered' AS BOOLEAN) AS fairings_recovered,
       launch ->> '$.links.patch.small' AS links_patch_small,
       launch ->> '$.links.webcast' AS links_webcast,
       launch ->> 'details' AS details
FROM launches
