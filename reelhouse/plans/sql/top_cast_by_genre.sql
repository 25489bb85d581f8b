-- The ten people in the casts of the most current movies of each genre.
WITH good_credits AS (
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
current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
cast_sets AS (SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id FROM cast_entries
              WHERE json_extract(e, '$.id') IS NOT NULL),
genres AS (SELECT DISTINCT id AS movie_id, gid AS genre_id
           FROM (SELECT id, unnest(genre_ids) AS gid FROM current_movies) WHERE gid IS NOT NULL),
counts AS (SELECT genre_id, person_id, count(*) AS movies FROM cast_sets JOIN genres USING (movie_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY movies DESC, person_id) AS rk FROM counts)
SELECT genre_id, CAST(rk AS INTEGER) AS rank, person_id, movies FROM ranked WHERE rk <= 10
