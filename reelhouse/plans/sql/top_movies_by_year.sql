-- The ten most popular current movies of each release year.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
dated AS (
    SELECT id, title, popularity,
           CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d
    FROM current_movies),
ranked AS (
    SELECT CAST(year(d) AS INTEGER) AS release_year, id, title, popularity,
           row_number() OVER (PARTITION BY year(d)
                              ORDER BY CASE WHEN isnan(popularity) THEN NULL ELSE popularity END DESC NULLS LAST,
                                       id) AS rk
    FROM dated WHERE d IS NOT NULL)
SELECT release_year, CAST(rk AS INTEGER) AS rank, id, title, popularity FROM ranked WHERE rk <= 10
