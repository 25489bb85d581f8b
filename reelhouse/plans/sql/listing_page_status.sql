-- Per crawl and genre: pages requested and kept, movies on kept pages, and why paging stopped.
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
kept AS (SELECT crawl_id, genre_id, max(j) AS k FROM prefixes GROUP BY ALL)
SELECT f.crawl_id, f.genre_id, CAST(count(*) AS INTEGER) AS pages_requested, CAST(kept.k AS INTEGER) AS pages_kept,
       sum(CASE WHEN f.page <= kept.k THEN f.n_results ELSE 0 END) AS movies,
       CASE WHEN kept.k = 6 THEN 'max_pages'
            ELSE coalesce(max(CASE WHEN f.page = kept.k + 1 THEN
                     CASE WHEN f.http_status IS NULL OR f.http_status <> 200 OR NOT f.valid THEN 'error' ELSE 'empty' END
                 END), 'missing') END AS stop_reason,
       CASE WHEN kept.k > 0 THEN 'ok' ELSE 'skipped' END AS status
FROM flags f JOIN kept USING (crawl_id, genre_id)
GROUP BY f.crawl_id, f.genre_id, kept.k
