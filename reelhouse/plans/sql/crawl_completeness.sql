-- Per crawl: genres fetched fully, partly or not at all, and movies on kept pages.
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
per_genre AS (
    SELECT f.crawl_id, f.genre_id, kept.k, sum(CASE WHEN f.page <= kept.k THEN f.n_results ELSE 0 END) AS movies
    FROM flags f JOIN kept USING (crawl_id, genre_id) GROUP BY ALL),
starts AS (SELECT crawl_id, min(requested_at) AS started_at FROM listing_pages GROUP BY crawl_id)
SELECT crawl_id, started_at, CAST(count(*) AS INTEGER) AS genres,
       CAST(count(*) FILTER (WHERE k = 6) AS INTEGER) AS genres_full,
       CAST(count(*) FILTER (WHERE k BETWEEN 1 AND 5) AS INTEGER) AS genres_partial,
       CAST(count(*) FILTER (WHERE k = 0) AS INTEGER) AS genres_empty, sum(movies) AS movies
FROM per_genre JOIN starts USING (crawl_id) GROUP BY crawl_id, started_at
