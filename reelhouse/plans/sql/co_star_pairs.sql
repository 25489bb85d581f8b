-- Pairs of actors sharing the casts of at least two movies.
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
cast_sets AS (SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id FROM cast_entries
              WHERE json_extract(e, '$.id') IS NOT NULL)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared
FROM cast_sets a JOIN cast_sets b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY ALL HAVING count(*) >= 2
