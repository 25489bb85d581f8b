-- Exact AUC of each raw feature as a score for the label, by counting positive-negative pairs.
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
long AS (
    SELECT genre, 'popularity' AS feature, popularity AS x, label FROM complete
    UNION ALL SELECT genre, 'vote_count', vote_count, label FROM complete
    UNION ALL SELECT genre, 'release_year', release_year, label FROM complete
    UNION ALL SELECT genre, 'release_month', release_month, label FROM complete),
pairs AS (
    SELECT p.genre, p.feature, avg(CASE WHEN p.x > n.x THEN 1.0 WHEN p.x = n.x THEN 0.5 ELSE 0.0 END) AS auc
    FROM long p JOIN long n ON p.genre = n.genre AND p.feature = n.feature AND p.label = 1 AND n.label = 0
    GROUP BY ALL)
SELECT k.genre, k.feature, pairs.auc FROM (SELECT DISTINCT genre, feature FROM long) k LEFT JOIN pairs USING (genre, feature)
