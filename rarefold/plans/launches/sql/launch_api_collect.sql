-- The flat, renumbered launch table.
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
), simple AS MATERIALIZED (
    SELECT flight_number, launch, launch -> '$.cores[0]' AS stage,
           CAST(make_timestamp(epoch_us(TRY_CAST(launch ->> 'date_utc' AS TIMESTAMPTZ))) AS DATE)
               AS launch_date
    FROM newest
    WHERE json_array_length(launch, 'cores') = 1 AND json_array_length(launch, 'payloads') = 1
)
SELECT row_number() OVER (ORDER BY simple.flight_number) AS flight_number,
       launch_date,
       rocket_name AS booster_version,
       coalesce(mass_kg, avg(mass_kg) OVER ()) AS payload_mass,
       orbit,
       pad_name AS launch_site,
       CASE stage ->> 'landing_success' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
            ELSE 'None' END || ' ' || coalesce(stage ->> 'landing_type', 'None') AS outcome,
       CAST(stage ->> 'flight' AS INTEGER) AS flights,
       CAST(stage ->> 'gridfins' AS BOOLEAN) AS grid_fins,
       CAST(stage ->> 'reused' AS BOOLEAN) AS reused,
       CAST(stage ->> 'legs' AS BOOLEAN) AS legs,
       stage ->> 'landpad' AS landing_pad,
       block, reuse_count AS reused_count, serial, longitude, latitude
FROM simple
LEFT JOIN rockets ON rocket_id = (launch ->> 'rocket')
LEFT JOIN launchpads ON pad_id = (launch ->> 'launchpad')
LEFT JOIN payloads ON payload_id = (launch ->> '$.payloads[0]')
LEFT JOIN cores ON core_id = (stage ->> 'core')
WHERE launch_date <= DATE '2020-11-13' AND rocket_name IS DISTINCT FROM 'Tavrin 1'
