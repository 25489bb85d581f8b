-- Reviews, movies and average rating per author.
WITH versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1)
SELECT author, count(*) AS n_reviews, count(DISTINCT movie_id) AS distinct_movies, avg(rating) AS avg_rating
FROM versions WHERE author IS NOT NULL GROUP BY author
