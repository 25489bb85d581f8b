-- Current version of every review, with the number of distinct update times seen.
SELECT review_id, movie_id, language, page, position, author, rating, content, created_at, updated_at, fetched_at,
       CAST(versions AS INTEGER) AS versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn,
           count(DISTINCT updated_at) OVER (PARTITION BY review_id) AS versions
    FROM movie_reviews)
WHERE rn = 1
