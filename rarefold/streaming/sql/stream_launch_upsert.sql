-- The newest copy of each launch.
WITH arrays AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM launch_responses
    WHERE status_code = 200
), launches AS (
    SELECT response_id, fetched_at, unnest(elements) AS launch,
           CAST(unnest(range(len(elements))) AS INTEGER) AS element_no
    FROM arrays
), newest AS MATERIALIZED (
    SELECT *, CAST(launch ->> 'flight_number' AS BIGINT) AS flight_number
    FROM launches
    WHERE flight_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_number ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1
)
SELECT flight_number, response_id, fetched_at,
       launch ->> 'name' AS name,
       launch ->> 'date_utc' AS date_utc,
       launch ->> 'rocket' AS rocket,
       launch ->> 'launchpad' AS launchpad,
       from_json(launch -> 'payloads', '["VARCHAR"]') AS payloads,
       CAST(coalesce(json_array_length(launch, 'cores'), 0) AS INTEGER) AS core_count,
       CAST(len([s FOR s IN (launch ->> '$.cores[*].landing_success') IF s = 'true']) AS INTEGER)
           AS landed_cores
FROM newest
