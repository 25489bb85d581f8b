-- Breadth-first distance of everyone credited from the most credited person, over shared movies.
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
people AS (
    SELECT DISTINCT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS person_id
    FROM (SELECT movie_id, e FROM cast_entries UNION ALL SELECT movie_id, e FROM crew_entries)
    WHERE CAST(json_extract(e, '$.id') AS BIGINT) IS NOT NULL),
counts AS (SELECT person_id, count(*) AS movies FROM people GROUP BY person_id),
centre AS (SELECT person_id FROM counts ORDER BY movies DESC, person_id LIMIT 1),
links AS (SELECT DISTINCT a.person_id AS one, b.person_id AS other FROM people a JOIN people b USING (movie_id) WHERE a.person_id <> b.person_id),
steps(person_id, degrees) USING KEY (person_id) AS (
    SELECT person_id, 0 FROM centre
    UNION
    SELECT l.other, min(s.degrees) + 1 FROM steps s JOIN links l ON l.one = s.person_id
    LEFT JOIN recurring.steps known ON known.person_id = l.other WHERE known.person_id IS NULL GROUP BY l.other)
SELECT c.person_id, c.movies, CAST(s.degrees AS INTEGER) AS degrees FROM counts c LEFT JOIN steps s USING (person_id)
