-- One wide row per current movie with details, cast size and review summary.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
good_details AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT movie_id, fetched_at, payload,
               row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM movie_details
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_extract(payload, '$.id') IS NOT NULL)
    WHERE rn = 1),
detail_years AS (
    SELECT movie_id, payload,
           CASE WHEN regexp_matches(json_extract_string(payload, '$.release_date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN year(try_strptime(json_extract_string(payload, '$.release_date'), '%Y-%m-%d')) END AS release_year
    FROM good_details),
good_credits AS (
    SELECT movie_id, payload FROM (
        SELECT movie_id, payload,
               row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM movie_credits
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND (json_type(payload, '$.cast') = 'ARRAY' OR json_type(payload, '$.crew') = 'ARRAY'))
    WHERE rn = 1),
cast_entries AS (
    SELECT movie_id, CAST(i - 1 AS INTEGER) AS position, e
    FROM (SELECT movie_id, unnest(CAST(json_extract(payload, '$.cast') AS JSON[])) AS e,
                 generate_subscripts(CAST(json_extract(payload, '$.cast') AS JSON[]), 1) AS i
          FROM good_credits WHERE json_type(payload, '$.cast') = 'ARRAY')),
crew_entries AS (
    SELECT movie_id, CAST(i - 1 AS INTEGER) AS position, e
    FROM (SELECT movie_id, unnest(CAST(json_extract(payload, '$.crew') AS JSON[])) AS e,
                 generate_subscripts(CAST(json_extract(payload, '$.crew') AS JSON[]), 1) AS i
          FROM good_credits WHERE json_type(payload, '$.crew') = 'ARRAY')),
versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn
        FROM movie_reviews) WHERE rn = 1),
rev AS (SELECT movie_id, count(*) AS n, avg(rating) AS r FROM versions GROUP BY movie_id)
SELECT c.id, c.title,
       CASE WHEN regexp_matches(c.release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(c.release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       c.popularity, c.vote_average,
       CAST(json_extract(d.payload, '$.runtime') AS INTEGER) AS runtime,
       CAST(json_extract(d.payload, '$.budget') AS BIGINT) AS budget,
       CAST(json_extract(d.payload, '$.revenue') AS BIGINT) AS revenue,
       CAST(CASE WHEN g.movie_id IS NULL THEN NULL
                 WHEN json_type(g.payload, '$.cast') = 'ARRAY' THEN json_array_length(g.payload, '$.cast') ELSE 0 END
            AS INTEGER) AS cast_size,
       coalesce(r.n, 0) AS n_reviews, r.r AS avg_review_rating
FROM current_movies c LEFT JOIN good_details d ON d.movie_id = c.id LEFT JOIN good_credits g ON g.movie_id = c.id
LEFT JOIN rev r ON r.movie_id = c.id
