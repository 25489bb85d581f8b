-- Reviews written per month and language.
WITH versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, language, count(*) AS n_reviews,
       count(DISTINCT movie_id) AS distinct_movies
FROM versions GROUP BY ALL
