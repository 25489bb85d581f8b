-- Rows of the warehouse's linked tables and how many of them refer to nothing.
WITH movies AS (
    SELECT id, title, original_language, release_date, popularity, vote_count, vote_average, adult, genre_ids,
           crawled_at AS last_seen, n_observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn,
               count(*) OVER (PARTITION BY id) AS n_observations
        FROM landed_movies)
    WHERE rn = 1),
genres AS (
    WITH parsed AS (
        SELECT response_id, fetched_at,
               CASE WHEN json_valid(body)
                    THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
        FROM genre_lists WHERE http_status = 200),
    latest AS (
        SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
    catalog AS (
        SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
        FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest))
    SELECT genre_id, genre_name, replace(lower(genre_name), ' ', '_') AS genre_slug, genre_pos, genre_pos < 10 AS selected
    FROM catalog),
cast_members AS (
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
    FROM cast_entries),
crew_members AS (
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
           json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.job') AS job,
           json_extract_string(e, '$.department') AS department
    FROM crew_entries),
reviews AS (
    SELECT review_id, movie_id, language, page, position, author, rating, content, created_at, updated_at, fetched_at,
           CAST(versions AS INTEGER) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, fetched_at DESC) AS rn,
               count(DISTINCT updated_at) OVER (PARTITION BY review_id) AS versions
        FROM movie_reviews)
    WHERE rn = 1),
good_details AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT movie_id, fetched_at, payload,
               row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM movie_details
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_extract(payload, '$.id') IS NOT NULL)
    WHERE rn = 1),
movie_genres AS (SELECT * FROM (SELECT DISTINCT id, unnest(genre_ids) AS genre_id FROM movies) WHERE genre_id IS NOT NULL)
SELECT 'movies' AS table_name, count(*) AS n_rows, CAST(NULL AS BIGINT) AS orphans, 'ok' AS status FROM movies
UNION ALL SELECT 'genres', count(*), NULL, 'ok' FROM genres
UNION ALL SELECT 'movie_genres', count(*), count(*) FILTER (WHERE genre_id NOT IN (SELECT genre_id FROM genres)), 'ok' FROM movie_genres
UNION ALL SELECT 'details', count(*), count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM movies)), 'ok' FROM good_details
UNION ALL SELECT 'cast_members', count(*), count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM movies)), 'ok' FROM cast_members
UNION ALL SELECT 'crew_members', count(*), count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM movies)), 'ok' FROM crew_members
UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM movies)), 'ok' FROM reviews
