-- Per person and genre: their current movies of the genre, all their current movies, and the share.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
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
people AS (
    SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id
    FROM (SELECT movie_id, e FROM cast_entries UNION ALL SELECT movie_id, e FROM crew_entries)
    WHERE CAST(json_extract(e, '$.id') AS BIGINT) IS NOT NULL),
credited AS (SELECT person_id, m.id, m.genre_ids FROM people p JOIN current_movies m ON m.id = p.movie_id),
totals AS (SELECT person_id, count(*) AS person_movies FROM credited GROUP BY person_id),
genres AS (SELECT DISTINCT person_id, id, unnest(genre_ids) AS genre_id FROM credited)
SELECT person_id, genre_id, count(*) AS movies, person_movies, count(*) / person_movies AS share
FROM genres JOIN totals USING (person_id) WHERE genre_id IS NOT NULL GROUP BY person_id, genre_id, person_movies
