-- Each landed movie with the flattened fields of its latest good detail response.
WITH good_details AS (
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
    FROM good_details)
SELECT m.id, json_extract_string(d.payload, '$.imdb_id') AS imdb_id,
       CAST(json_extract(d.payload, '$.runtime') AS INTEGER) AS runtime,
       CAST(json_extract(d.payload, '$.budget') AS BIGINT) AS budget,
       CAST(json_extract(d.payload, '$.revenue') AS BIGINT) AS revenue,
       json_extract_string(d.payload, '$.status') AS status, json_extract_string(d.payload, '$.tagline') AS tagline,
       list_transform(CAST(json_extract(d.payload, '$.production_countries') AS JSON[]),
                      lambda x: json_extract_string(x, '$.iso_3166_1')) AS countries,
       list_transform(CAST(json_extract(d.payload, '$.genres') AS JSON[]),
                      lambda x: json_extract_string(x, '$.name')) AS genre_names,
       d.fetched_at
FROM (SELECT DISTINCT id FROM landed_movies) m LEFT JOIN good_details d ON d.movie_id = m.id
