-- Movies per production country and release year, from latest good details.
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
    FROM good_details),
countries AS (
    SELECT DISTINCT movie_id, release_year, json_extract_string(c, '$.iso_3166_1') AS country
    FROM (SELECT movie_id, release_year, unnest(CAST(json_extract(payload, '$.production_countries') AS JSON[])) AS c
          FROM detail_years WHERE json_type(payload, '$.production_countries') = 'ARRAY'))
SELECT country, CAST(release_year AS INTEGER) AS release_year, count(*) AS n_movies
FROM countries WHERE country IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL
