-- Three requests per landed movie and whether the logs hold a good answer.
WITH movies AS (SELECT DISTINCT id FROM landed_movies),
details AS (
    SELECT DISTINCT movie_id FROM movie_details
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_extract(payload, '$.id') IS NOT NULL),
credits AS (
    SELECT DISTINCT movie_id FROM movie_credits
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND (json_type(payload, '$.cast') = 'ARRAY' OR json_type(payload, '$.crew') = 'ARRAY')),
reviews AS (SELECT DISTINCT movie_id FROM movie_reviews WHERE language = 'en-US' AND page = 1)
SELECT id, 'details' AS lookup, 'movie/' || id AS endpoint, CAST(NULL AS VARCHAR) AS language, CAST(NULL AS INTEGER) AS page,
       id IN (SELECT movie_id FROM details) AS answered FROM movies
UNION ALL
SELECT id, 'credits', 'movie/' || id || '/credits', NULL, NULL, id IN (SELECT movie_id FROM credits) FROM movies
UNION ALL
SELECT id, 'reviews', 'movie/' || id || '/reviews', 'en-US', 1, id IN (SELECT movie_id FROM reviews) FROM movies
