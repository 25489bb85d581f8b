-- Unbroken series of a genre file's landings that list a movie.
WITH landings AS (
    SELECT source_file, batch_id, max(crawled_at) AS crawled FROM landed_movies GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY crawled, batch_id) AS n, count(*) OVER (PARTITION BY source_file) AS newest FROM landings),
listed AS (
    SELECT source_file, id, n, newest, crawled, min(row_pos) AS pos
    FROM landed_movies JOIN numbered USING (source_file, batch_id) GROUP BY ALL),
marked AS (
    SELECT *, CASE WHEN lag(n) OVER w = n - 1 THEN 0 ELSE 1 END AS starts FROM listed WINDOW w AS (PARTITION BY source_file, id ORDER BY n)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY source_file, id ORDER BY n) AS run FROM marked)
SELECT source_file, id, CAST(run AS INTEGER) AS run, min(crawled) AS first_listed, max(crawled) AS last_listed, count(*) AS landings,
       CAST(min(pos) + 1 AS INTEGER) AS best_rank, max(n) = max(newest) AS ongoing
FROM runs GROUP BY source_file, id, run
