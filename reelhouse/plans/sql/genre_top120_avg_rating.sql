-- Average rating of the 120 most popular current movies of each of the first ten genres.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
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
memberships AS (
    SELECT DISTINCT id, popularity, vote_average, gid AS genre_id
    FROM (SELECT id, popularity, vote_average, unnest(genre_ids) AS gid FROM current_movies) WHERE gid IS NOT NULL),
ranked AS (
    SELECT c.genre_name, m.vote_average,
           row_number() OVER (PARTITION BY c.genre_id
                              ORDER BY CASE WHEN isnan(m.popularity) THEN NULL ELSE m.popularity END DESC NULLS LAST,
                                       m.id) AS rk
    FROM memberships m JOIN catalog c USING (genre_id) WHERE c.genre_pos < 10)
SELECT genre_name, count(*) AS n_movies, avg(CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END) AS avg_rating
FROM ranked WHERE rk <= 120 GROUP BY genre_name
