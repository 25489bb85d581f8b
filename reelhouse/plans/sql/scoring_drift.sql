-- Distance between the training rows and the current movies of each training genre, by feature.
WITH latest_batches AS (
    SELECT source_file, batch_id FROM (
        SELECT source_file, batch_id,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
        FROM landed_movies) WHERE rn = 1),
contents AS (
    SELECT DISTINCT ON (source_file, batch_id, row_pos) l.*
    FROM landed_movies l JOIN latest_batches USING (source_file, batch_id)),
prepared AS (
    SELECT *, regexp_extract(source_file, '^movies_(.*)\.parquet$', 1) AS genre,
           CAST(year(d) AS INTEGER) AS release_year, CAST(month(d) AS INTEGER) AS release_month,
           CASE WHEN vote_average < 6.5 THEN 0 ELSE 1 END AS label
    FROM (SELECT *, CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d
          FROM contents
          WHERE source_file IN ('movies_crime.parquet', 'movies_comedy.parquet', 'movies_drama.parquet',
                                'movies_family.parquet', 'movies_action.parquet'))),
complete AS (
    SELECT * FROM prepared
    WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND vote_count IS NOT NULL
      AND release_year IS NOT NULL AND release_month IS NOT NULL),
current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200),
latest AS (
    SELECT genres FROM parsed WHERE len(genres) > 0 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
catalog AS (
    SELECT g.id AS genre_id, g.name AS genre_name, CAST(i - 1 AS INTEGER) AS genre_pos
    FROM (SELECT unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM latest)),
members AS (
    SELECT DISTINCT id, lower(c.genre_name) AS genre, popularity, vote_count, CAST(year(d) AS INTEGER) AS release_year, CAST(month(d) AS INTEGER) AS release_month
    FROM (SELECT *, unnest(genre_ids) AS genre_id,
                 CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d
          FROM current_movies) JOIN catalog c USING (genre_id)),
now AS (SELECT * FROM members WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND vote_count IS NOT NULL AND release_year IS NOT NULL),
before_long AS (
    SELECT genre, 'popularity' AS feature, popularity AS x FROM complete
    UNION ALL SELECT genre, 'vote_count', vote_count FROM complete
    UNION ALL SELECT genre, 'release_year', release_year FROM complete
    UNION ALL SELECT genre, 'release_month', release_month FROM complete),
now_long AS (
    SELECT genre, 'popularity' AS feature, popularity AS x FROM now
    UNION ALL SELECT genre, 'vote_count', vote_count FROM now
    UNION ALL SELECT genre, 'release_year', release_year FROM now
    UNION ALL SELECT genre, 'release_month', release_month FROM now),
before_stats AS (SELECT genre, feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd FROM before_long GROUP BY ALL),
now_stats AS (SELECT genre, feature, count(*) AS n, avg(x) AS mean FROM now_long GROUP BY ALL),
every AS (
    SELECT * FROM (SELECT unnest(['crime', 'comedy', 'drama', 'family', 'action']) AS genre),
                  (SELECT unnest(['popularity', 'vote_count', 'release_year', 'release_month']) AS feature))
SELECT genre, feature, coalesce(b.n, 0) AS train_n, coalesce(c.n, 0) AS current_n, b.mean AS train_mean, c.mean AS current_mean,
       c.mean - b.mean AS difference, CASE WHEN c.mean - b.mean IS NULL THEN NULL WHEN coalesce(b.sd, 0) = 0 THEN 0.0 ELSE (c.mean - b.mean) / b.sd END AS shift
FROM every LEFT JOIN before_stats b USING (genre, feature) LEFT JOIN now_stats c USING (genre, feature)
