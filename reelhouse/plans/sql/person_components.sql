-- Collaboration clusters: people linked by being credited (cast or crew) on the same movie.
WITH RECURSIVE good_credits AS (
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
edges AS (
    SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id FROM cast_entries
    WHERE json_extract(e, '$.id') IS NOT NULL
    UNION
    SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) FROM crew_entries
    WHERE json_extract(e, '$.id') IS NOT NULL),
links AS (SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM edges a JOIN edges b USING (movie_id)),
reach(person_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.person_id, l.b FROM reach r JOIN links l ON l.a = r.other),
components AS (SELECT person_id, min(other) AS component_id FROM reach GROUP BY person_id)
SELECT person_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM components
