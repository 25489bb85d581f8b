-- One current row per movie: its newest landed observation, with the observation count.
SELECT id, title, original_language, release_date, popularity, vote_count, vote_average, adult, genre_ids,
       crawled_at AS last_seen, n_observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                 source_file ASC, row_pos ASC) AS rn,
           count(*) OVER (PARTITION BY id) AS n_observations
    FROM landed_movies)
WHERE rn = 1
