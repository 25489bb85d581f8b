-- Report of a verified per-genre write that succeeds on its first attempt.
WITH latest_batches AS (
    SELECT source_file, batch_id FROM (
        SELECT source_file, batch_id,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
        FROM landed_movies) WHERE rn = 1),
contents AS (
    SELECT DISTINCT ON (source_file, batch_id, row_pos) l.*
    FROM landed_movies l JOIN latest_batches USING (source_file, batch_id))
SELECT regexp_extract(source_file, '^movies_(.*)\.parquet$', 1) AS genre_slug, count(*) AS expected_rows,
       count(*) AS written_rows, 1 AS attempts, 'ok' AS status
FROM contents GROUP BY source_file
