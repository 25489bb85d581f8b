-- Language tags of current review versions, with shares.
WITH versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1)
SELECT language, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share FROM versions GROUP BY language
