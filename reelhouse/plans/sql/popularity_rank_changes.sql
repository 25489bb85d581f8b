-- Each movie's rank in a genre file landing against the file's previous landing.
WITH landings AS (
    SELECT source_file, batch_id,
           lag(batch_id) OVER (PARTITION BY source_file ORDER BY min(crawled_at), batch_id) AS prev_batch
    FROM landed_movies GROUP BY source_file, batch_id),
positions AS (
    SELECT source_file, batch_id, id, min(row_pos) + 1 AS rank, arg_min_null(popularity, row_pos) AS popularity
    FROM landed_movies GROUP BY ALL),
paired AS (
    SELECT p.source_file, p.batch_id, p.id, p.rank, q.rank AS prev_rank, p.popularity, q.popularity AS prev_popularity
    FROM positions p JOIN landings l USING (source_file, batch_id)
    LEFT JOIN positions q ON q.source_file = p.source_file AND q.batch_id = l.prev_batch AND q.id = p.id)
SELECT source_file, batch_id, id, CAST(rank AS INTEGER) AS rank, CAST(prev_rank AS INTEGER) AS prev_rank,
       CAST(prev_rank - rank AS INTEGER) AS change
FROM paired
