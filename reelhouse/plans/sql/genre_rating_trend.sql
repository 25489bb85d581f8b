-- Average rating per catalog genre at the end of each month, over each movie's newest row among those landed by then.
WITH parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (
    SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest)),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM landed_movies),
known AS (
    SELECT month_start, id, genre_ids, CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END AS v FROM (
        SELECT month_start, l.*, row_number() OVER (PARTITION BY month_start, id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                                    source_file ASC, row_pos ASC) AS rn
        FROM months JOIN landed_movies l ON l.landed_at < month_start + INTERVAL 1 MONTH) WHERE rn = 1),
memberships AS (SELECT DISTINCT month_start, id, v, unnest(genre_ids) AS genre_id FROM known)
SELECT month_start, genre_id, genre_name, count(*) AS n_movies, count(v) AS n_rated, avg(v) AS avg_rating
FROM memberships JOIN catalog USING (genre_id) GROUP BY ALL
