-- Pairs of genres listed together on current movies, with Jaccard similarity.
WITH current_movies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, landed_at DESC, batch_id DESC,
                                     source_file ASC, row_pos ASC) AS rn
        FROM landed_movies) WHERE rn = 1),
g AS (SELECT DISTINCT id, gid FROM (SELECT id, unnest(genre_ids) AS gid FROM current_movies) WHERE gid IS NOT NULL),
per_genre AS (SELECT gid, count(*) AS n FROM g GROUP BY gid),
pairs AS (SELECT a.gid AS genre_a, b.gid AS genre_b, count(*) AS n_both FROM g a JOIN g b ON a.id = b.id AND a.gid < b.gid
          GROUP BY ALL)
SELECT genre_a, genre_b, n_both AS "both", n_both / (na.n + nb.n - n_both) AS jaccard
FROM pairs JOIN per_genre na ON na.gid = genre_a JOIN per_genre nb ON nb.gid = genre_b
