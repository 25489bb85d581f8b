-- Per movie, the ten others with which it shares the most reviewers.
WITH seen AS (
    SELECT DISTINCT author, movie_id FROM (
        SELECT author, movie_id, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews)
    WHERE rn = 1 AND author IS NOT NULL AND movie_id IS NOT NULL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_reviewers
    FROM seen a JOIN seen b ON a.author = b.author AND a.movie_id <> b.movie_id
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY shared_reviewers DESC, other_id) AS rank FROM pairs)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, shared_reviewers FROM ranked WHERE rank <= 10
