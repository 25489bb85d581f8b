-- Distinct movie-to-genre links seen in any landing, with the first crawl that carried each.
SELECT id, gid AS genre_id, min(crawled_at) AS first_seen
FROM (SELECT id, crawled_at, unnest(genre_ids) AS gid FROM landed_movies)
WHERE gid IS NOT NULL GROUP BY ALL
