-- The hundred most frequent words of current en-US reviews.
WITH versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1),
words AS (
    SELECT review_id, lower(w) AS word
    FROM (SELECT review_id, unnest(regexp_extract_all(content, '\p{L}+')) AS w FROM versions WHERE language = 'en-US')),
totals AS (SELECT word, count(*) AS count, count(DISTINCT review_id) AS docs FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count, docs
FROM totals ORDER BY count DESC, word LIMIT 100
