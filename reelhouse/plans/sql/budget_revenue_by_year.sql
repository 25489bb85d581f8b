-- Budgets and revenues of movies with both known, per release year of their details.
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
money AS (SELECT release_year, CAST(json_extract(payload, '$.budget') AS BIGINT) AS budget,
                 CAST(json_extract(payload, '$.revenue') AS BIGINT) AS revenue FROM detail_years)
SELECT CAST(release_year AS INTEGER) AS release_year, count(*) AS n_movies, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue, sum(revenue) / sum(budget) AS ratio
FROM money WHERE release_year IS NOT NULL AND budget > 0 AND revenue > 0 GROUP BY 1
