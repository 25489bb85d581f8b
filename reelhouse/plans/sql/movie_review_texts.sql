-- Every landed movie with its first fifty en-US first-page review texts, in order.
WITH versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1),
firsts AS (
    SELECT movie_id, content, position, review_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY position NULLS LAST, review_id) AS k
    FROM versions WHERE language = 'en-US' AND page = 1),
texts AS (SELECT movie_id AS id, list(content ORDER BY k) AS reviews FROM firsts WHERE k <= 50 GROUP BY movie_id)
SELECT m.id, coalesce(t.reviews, []) AS reviews, CAST(len(coalesce(t.reviews, [])) AS INTEGER) AS n_reviews
FROM (SELECT DISTINCT id FROM landed_movies) m LEFT JOIN texts t USING (id)
