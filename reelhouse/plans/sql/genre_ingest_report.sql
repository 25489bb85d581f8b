-- Per selected catalog genre: movie rows its kept listing pages gave over all crawls, ok or skipped.
WITH parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest)),
pages AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl_id, genre_id, page ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM listing_pages) WHERE rn = 1),
flags AS (
    SELECT *, http_status = 200 AND coalesce(json_valid(body), false)
               AND coalesce(try(json_type(body)) = 'OBJECT', false)
               AND coalesce(try(json_type(body, '$.results')) = 'ARRAY', false)
               AND coalesce(try(json_array_length(body, '$.results')), 0) > 0 AS good,
           coalesce(try(json_array_length(body, '$.results')), 0) AS n_results
    FROM pages),
keys AS (SELECT DISTINCT crawl_id, genre_id FROM flags),
prefixes AS (
    SELECT k.crawl_id, k.genre_id, j.range AS j
    FROM keys k CROSS JOIN range(0, 7) j
    LEFT JOIN flags f ON f.crawl_id = k.crawl_id AND f.genre_id = k.genre_id AND f.page BETWEEN 1 AND j.range AND f.good
    GROUP BY ALL HAVING count(f.page) = j.range),
kept AS (SELECT crawl_id, genre_id, max(j) AS k FROM prefixes GROUP BY ALL),
rows AS (
    SELECT f.genre_id, sum(f.n_results) AS n FROM flags f JOIN kept USING (crawl_id, genre_id)
    WHERE f.page <= kept.k GROUP BY f.genre_id)
SELECT c.genre_id, replace(lower(c.genre_name), ' ', '_') AS genre_slug, c.genre_pos, coalesce(r.n, 0) AS rows,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'ok' ELSE 'skipped' END AS status
FROM catalog c LEFT JOIN rows r USING (genre_id) WHERE c.genre_pos < 10
