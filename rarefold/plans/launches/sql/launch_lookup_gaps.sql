-- Ids that launches use and their lookup table lacks.
WITH arrays AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM launch_responses
    WHERE status_code = 200
), launches AS (
    SELECT response_id, fetched_at, unnest(elements) AS launch,
           CAST(unnest(range(len(elements))) AS INTEGER) AS element_no
    FROM arrays
), used AS (
    SELECT 'rockets' AS lookup_table, launch ->> 'rocket' AS missing_id, response_id FROM launches
    UNION ALL
    SELECT 'launchpads', launch ->> 'launchpad', response_id FROM launches
    UNION ALL
    SELECT 'payloads', unnest(launch ->> '$.payloads[*]'), response_id FROM launches
    UNION ALL
    SELECT 'cores', unnest(launch ->> '$.cores[*].core'), response_id FROM launches
), known AS (
    SELECT 'rockets' AS lookup_table, rocket_id AS missing_id FROM rockets
    UNION ALL SELECT 'launchpads', pad_id FROM launchpads
    UNION ALL SELECT 'payloads', payload_id FROM payloads
    UNION ALL SELECT 'cores', core_id FROM cores
)
SELECT lookup_table, missing_id, count(*) AS reference_count, min(response_id) AS first_response_id
FROM used ANTI JOIN known USING (lookup_table, missing_id)
WHERE missing_id <> ''
GROUP BY ALL
