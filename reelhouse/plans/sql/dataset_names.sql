-- File, table and prediction-table names of each catalog genre.
WITH parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (
    SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest)), slugs AS (SELECT genre_id, replace(lower(genre_name), ' ', '_') AS slug FROM catalog)
SELECT genre_id, slug, 'movies_' || slug || '.parquet' AS file_name, 'movies_' || slug AS table_name,
       'logistic_regression_predictions_' || slug AS prediction_table
FROM slugs
