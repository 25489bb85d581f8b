-- JSON value kinds seen per movie field in listing responses.
WITH fetches AS (SELECT DISTINCT ON (fetch_id) * FROM listing_pages),
elements AS (
    SELECT unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e FROM fetches
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
fields AS (
    SELECT f AS field, json_type(e, '$.' || f) AS t
    FROM elements CROSS JOIN (SELECT unnest(['adult', 'genre_ids', 'id', 'original_language', 'overview',
                                             'popularity', 'release_date', 'title', 'video', 'vote_average',
                                             'vote_count']) AS f))
SELECT field, CASE WHEN t IS NULL THEN 'missing' WHEN t = 'NULL' THEN 'null' WHEN t = 'BOOLEAN' THEN 'boolean'
                   WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object'
                   WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' ELSE 'float' END AS kind,
       count(*) AS n
FROM fields GROUP BY ALL
