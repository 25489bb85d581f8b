-- The twenty movies with the most current review versions (exact counts).
WITH versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1)
SELECT movie_id, count(*) AS est_count FROM versions GROUP BY movie_id ORDER BY est_count DESC, movie_id LIMIT 20
