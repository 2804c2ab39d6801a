-- The responses without a usable launch array.
SELECT response_id, fetched_at, status_code,
       if(status_code = 200, 'unreadable body', 'failed request') AS reason
FROM launch_responses
WHERE status_code <> 200
   OR CASE WHEN json_valid(body) THEN json_type(body) END IS DISTINCT FROM 'ARRAY'
