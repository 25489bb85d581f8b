-- Per movie: counts and average rating of its current review versions.
WITH versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1)
SELECT movie_id, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM versions GROUP BY movie_id
