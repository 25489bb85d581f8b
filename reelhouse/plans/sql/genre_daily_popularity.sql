-- Per genre file and crawl day: rows, distinct movies, mean and maximum popularity.
WITH rows AS (SELECT DISTINCT ON (source_file, batch_id, row_pos) * FROM landed_movies)
SELECT source_file, CAST(crawled_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT id) AS distinct_movies,
       avg(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END) AS avg_popularity,
       max(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END) AS max_popularity
FROM rows GROUP BY ALL
