-- Genre files after all crawls: per genre, the rows of its newest crawl that produced movies.
WITH pages AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl_id, genre_id, page ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM listing_pages) WHERE rn = 1),
flags AS (
    SELECT *, coalesce(json_valid(body), false) AS valid,
           http_status = 200 AND coalesce(json_valid(body), false)
               AND coalesce(try(json_type(body)) = 'OBJECT', false)
               AND coalesce(try(json_type(body, '$.results')) = 'ARRAY', false)
               AND coalesce(try(json_array_length(body, '$.results')), 0) > 0 AS good,
           coalesce(try(json_array_length(body, '$.results')), 0) AS n_results
    FROM pages),
keys AS (SELECT DISTINCT crawl_id, genre_id FROM flags),
-- k is the largest j in 0..6 such that pages 1..j are all present and good
prefixes AS (
    SELECT k.crawl_id, k.genre_id, j.range AS j
    FROM keys k CROSS JOIN range(0, 7) j
    LEFT JOIN flags f ON f.crawl_id = k.crawl_id AND f.genre_id = k.genre_id AND f.page BETWEEN 1 AND j.range AND f.good
    GROUP BY ALL HAVING count(f.page) = j.range),
kept AS (SELECT crawl_id, genre_id, max(j) AS k FROM prefixes GROUP BY ALL),
parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (
    SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest)),
entries AS (
    SELECT f.crawl_id, f.genre_id, f.page, f.requested_at,
           unnest(CAST(json_extract(f.body, '$.results') AS JSON[])) AS e,
           generate_subscripts(CAST(json_extract(f.body, '$.results') AS JSON[]), 1) - 1 AS pos
    FROM flags f JOIN kept USING (crawl_id, genre_id) WHERE f.page <= kept.k),
rows AS (
    SELECT entries.*, replace(lower(c.genre_name), ' ', '_') AS genre_slug
    FROM entries JOIN catalog c USING (genre_id) WHERE c.genre_pos < 10),
chosen AS (
    SELECT genre_id, crawl_id FROM (
        SELECT genre_id, crawl_id, row_number() OVER (PARTITION BY genre_id ORDER BY min(requested_at) DESC, crawl_id DESC) AS rk
        FROM rows GROUP BY genre_id, crawl_id) WHERE rk = 1)
SELECT genre_id, genre_slug, crawl_id, page, CAST(pos AS INTEGER) AS pos, CAST(json_extract(e, '$.id') AS BIGINT) AS id, json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.release_date') AS release_date,
       CAST(json_extract(e, '$.popularity') AS DOUBLE) AS popularity,
       CAST(CAST(json_extract(e, '$.vote_count') AS DOUBLE) AS BIGINT) AS vote_count,
       CAST(json_extract(e, '$.vote_average') AS DOUBLE) AS vote_average
FROM rows JOIN chosen USING (genre_id, crawl_id)
