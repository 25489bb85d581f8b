-- Training rows per genre with labels and features standardized within the genre.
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
stats AS (
    SELECT genre, avg(popularity) AS mp, stddev_samp(popularity) AS sp, avg(vote_count) AS mv,
           stddev_samp(vote_count) AS sv, avg(release_year) AS my, stddev_samp(release_year) AS sy,
           avg(release_month) AS mm, stddev_samp(release_month) AS sm
    FROM complete GROUP BY genre)
SELECT genre, row_pos, id, title, vote_average, label,
       CASE WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE (popularity - mp) / sp END AS z_popularity,
       CASE WHEN coalesce(sv, 0) = 0 THEN 0.0 ELSE (vote_count - mv) / sv END AS z_vote_count,
       CASE WHEN coalesce(sy, 0) = 0 THEN 0.0 ELSE (release_year - my) / sy END AS z_release_year,
       CASE WHEN coalesce(sm, 0) = 0 THEN 0.0 ELSE (release_month - mm) / sm END AS z_release_month
FROM complete JOIN stats USING (genre)
