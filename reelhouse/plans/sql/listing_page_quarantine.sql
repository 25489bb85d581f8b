-- Unusable listing responses (one per fetch id) with the first reason that applies.
WITH fetches AS (SELECT DISTINCT ON (fetch_id) * FROM listing_pages)
SELECT fetch_id, crawl_id, genre_id, page, reason FROM (
    SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
                   WHEN body IS NULL OR body = '' THEN 'no_body'
                   WHEN NOT json_valid(body) THEN 'malformed_json'
                   WHEN try(json_type(body, '$.results')) IS DISTINCT FROM 'ARRAY' THEN 'no_results'
                   WHEN try(json_array_length(body, '$.results')) = 0 THEN 'empty_results' END AS reason
    FROM fetches)
WHERE reason IS NOT NULL
