-- Load report per manifest entry: rows of the named file as it stands, or failed when it never landed.
WITH latest_batches AS (
    SELECT source_file, batch_id FROM (
        SELECT source_file, batch_id,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
        FROM landed_movies) WHERE rn = 1),
contents AS (
    SELECT DISTINCT ON (source_file, batch_id, row_pos) l.*
    FROM landed_movies l JOIN latest_batches USING (source_file, batch_id)),
counts AS (SELECT source_file, count(*) AS n FROM contents GROUP BY source_file)
SELECT m.entry_pos, m.file_name, m.table_name, c.n AS rows, CASE WHEN c.n IS NULL THEN 'failed' ELSE 'ok' END AS status
FROM load_manifest m LEFT JOIN counts c ON c.source_file = m.file_name
