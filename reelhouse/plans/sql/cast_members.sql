-- One row per cast entry of each movie's latest good credits.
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
          FROM good_credits WHERE json_type(payload, '$.crew') = 'ARRAY'))
SELECT movie_id, position, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id,
       json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.character') AS character,
       CAST(json_extract(e, '$.order') AS INTEGER) AS cast_order, CAST(json_extract(e, '$.gender') AS INTEGER) AS gender
FROM cast_entries
