-- Reviews edited after their first fetch, with what changed between first and last version.
WITH per_version AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id, updated_at ORDER BY fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at) AS first_rank,
           row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS last_rank,
           count(*) OVER (PARTITION BY review_id) AS versions
    FROM per_version)
SELECT l.review_id, l.movie_id, CAST(l.versions AS INTEGER) AS versions, f.updated_at AS first_updated,
       l.updated_at AS last_updated, f.rating IS DISTINCT FROM l.rating AS rating_changed,
       f.content IS DISTINCT FROM l.content AS content_changed
FROM ordered l JOIN ordered f ON f.review_id = l.review_id AND f.first_rank = 1
WHERE l.last_rank = 1 AND l.versions >= 2
