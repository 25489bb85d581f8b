-- One row per results entry of every distinct listing response whose body is a JSON object.
WITH fetches AS (SELECT DISTINCT ON (fetch_id) * FROM listing_pages),
objects AS (
    SELECT * FROM fetches
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
entries AS (
    SELECT fetch_id, crawl_id, genre_id, page, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e,
           generate_subscripts(CAST(json_extract(body, '$.results') AS JSON[]), 1) - 1 AS pos
    FROM objects)
SELECT fetch_id, crawl_id, genre_id, page, CAST(pos AS INTEGER) AS pos,
       CAST(json_extract(e, '$.id') AS BIGINT) AS id, json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.original_language') AS original_language,
       json_extract_string(e, '$.release_date') AS release_date,
       CAST(json_extract(e, '$.popularity') AS DOUBLE) AS popularity,
       CAST(CAST(json_extract(e, '$.vote_count') AS DOUBLE) AS BIGINT) AS vote_count,
       CAST(json_extract(e, '$.vote_average') AS DOUBLE) AS vote_average,
       CAST(json_extract(e, '$.adult') AS BOOLEAN) AS adult,
       CAST(json_extract(e, '$.genre_ids') AS BIGINT[]) AS genre_ids
FROM entries
