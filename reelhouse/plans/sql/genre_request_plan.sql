-- Listing requests of one crawl: pages one to six of each of the first ten catalog genres.
WITH parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (
    SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest))
SELECT genre_id, replace(lower(genre_name), ' ', '_') AS genre_slug, CAST(p.range AS INTEGER) AS page,
       'popularity.desc' AS sort_by
FROM catalog CROSS JOIN range(1, 7) p WHERE genre_pos < 10
