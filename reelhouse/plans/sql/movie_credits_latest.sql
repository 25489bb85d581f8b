-- Per landed movie: cast and crew sizes, lead actor and directors from its latest good credits.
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
leads AS (
    SELECT movie_id, CAST(json_extract(e, '$.id') AS BIGINT) AS lead_person_id FROM (
        SELECT movie_id, e, row_number() OVER (PARTITION BY movie_id
            ORDER BY CAST(json_extract(e, '$.order') AS INTEGER) NULLS LAST, position) AS rk
        FROM cast_entries) WHERE rk = 1),
directors AS (
    SELECT movie_id, list(json_extract_string(e, '$.name') ORDER BY position) AS directors
    FROM crew_entries WHERE json_extract_string(e, '$.job') = 'Director' GROUP BY movie_id),
summary AS (
    SELECT g.movie_id AS id,
           CAST(CASE WHEN json_type(payload, '$.cast') = 'ARRAY' THEN json_array_length(payload, '$.cast') ELSE 0 END
                AS INTEGER) AS cast_size,
           CAST(CASE WHEN json_type(payload, '$.crew') = 'ARRAY' THEN json_array_length(payload, '$.crew') ELSE 0 END
                AS INTEGER) AS crew_size,
           l.lead_person_id, coalesce(d.directors, []) AS directors
    FROM good_credits g LEFT JOIN leads l USING (movie_id) LEFT JOIN directors d USING (movie_id))
SELECT m.id, s.cast_size, s.crew_size, s.lead_person_id, s.directors
FROM (SELECT DISTINCT id FROM landed_movies) m LEFT JOIN summary s USING (id)
