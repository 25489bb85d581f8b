-- Row counts of every landed file per batch, with copy detection.
SELECT source_file, batch_id, count(*) AS rows, count(DISTINCT row_pos) AS distinct_rows,
       CAST(floor(count(*) / count(DISTINCT row_pos)) AS INTEGER) AS copies, count(DISTINCT id) AS distinct_ids,
       max(landed_at) AS landed_at
FROM landed_movies GROUP BY source_file, batch_id
