-- Distinct current movies released per calendar month.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
dated AS (
    SELECT id, CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d
    FROM current_movies)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(DISTINCT id) AS n_movies
FROM dated WHERE d IS NOT NULL GROUP BY 1
