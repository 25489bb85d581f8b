-- Versions of each movie's (title, rating) across landings, with validity intervals.
WITH ordered AS (
    SELECT id, title, vote_average, crawled_at,
           row_number() OVER w AS n, lag(title) OVER w AS prev_title, lag(vote_average) OVER w AS prev_vote
    FROM landed_movies
    WINDOW w AS (PARTITION BY id ORDER BY crawled_at, landed_at, batch_id, source_file, row_pos)),
starts AS (
    SELECT * FROM ordered
    WHERE n = 1 OR title IS DISTINCT FROM prev_title OR vote_average IS DISTINCT FROM prev_vote)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY n) AS INTEGER) AS version, title, vote_average,
       crawled_at AS valid_from, lead(crawled_at) OVER (PARTITION BY id ORDER BY n) AS valid_to,
       lead(n) OVER (PARTITION BY id ORDER BY n) IS NULL AS is_current
FROM starts
