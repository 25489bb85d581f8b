-- Distinct raw release dates with their strict parse.
WITH raw AS (
    SELECT release_date AS release_date_raw, count(*) AS n_rows
    FROM landed_movies WHERE release_date IS NOT NULL GROUP BY 1),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(release_date_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   THEN CAST(try_strptime(release_date_raw, '%Y-%m-%d') AS DATE) END AS release_date
    FROM raw)
SELECT release_date_raw, release_date, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month, n_rows
FROM parsed
