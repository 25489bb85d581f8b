-- Content of every table after the manifest load: the file of the table's last entry that landed.
WITH latest_batches AS (
    SELECT source_file, batch_id FROM (
        SELECT source_file, batch_id,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, batch_id DESC) AS rn
        FROM landed_movies) WHERE rn = 1),
contents AS (
    SELECT DISTINCT ON (source_file, batch_id, row_pos) l.*
    FROM landed_movies l JOIN latest_batches USING (source_file, batch_id)),
winners AS (
    SELECT table_name, file_name FROM (
        SELECT table_name, file_name, row_number() OVER (PARTITION BY table_name ORDER BY entry_pos DESC) AS rk
        FROM load_manifest WHERE file_name IN (SELECT source_file FROM contents)) WHERE rk = 1)
SELECT w.table_name, c.source_file, c.batch_id, c.row_pos, c.id, c.title, c.release_date, c.popularity, c.vote_count,
       c.vote_average, c.genre_ids
FROM winners w JOIN contents c ON c.source_file = w.file_name
