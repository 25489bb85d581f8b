-- Unusable detail responses with the first reason that applies.
SELECT movie_id, fetched_at, http_status, reason FROM (
    SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
                   WHEN payload IS NULL OR payload = '' THEN 'no_payload'
                   WHEN NOT json_valid(payload) THEN 'malformed_json'
                   WHEN try(json_type(payload)) <> 'OBJECT' OR try(json_extract(payload, '$.id')) IS NULL
                        THEN 'error_object' END AS reason
    FROM movie_details)
WHERE reason IS NOT NULL
