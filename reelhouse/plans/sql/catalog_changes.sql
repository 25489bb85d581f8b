-- Genre changes between successive good en-US catalog responses.
WITH parsed AS (
    SELECT response_id, fetched_at,
           CASE WHEN json_valid(body)
                THEN try(from_json(body, '{"genres":[{"id":"BIGINT","name":"VARCHAR"}]}')).genres END AS genres
    FROM genre_lists WHERE http_status = 200 AND language = 'en-US'),
seq AS (
    SELECT response_id, genres, row_number() OVER (ORDER BY fetched_at, response_id) AS s
    FROM parsed WHERE len(genres) > 0),
entries AS (
    SELECT DISTINCT ON (s, genre_id) s, genre_id, name, pos FROM (
        SELECT s, g.id AS genre_id, g.name AS name, CAST(i - 1 AS INTEGER) AS pos
        FROM (SELECT s, unnest(genres) AS g, generate_subscripts(genres, 1) AS i FROM seq))
    ORDER BY s, genre_id, pos),
steps AS (SELECT s FROM seq WHERE s > 1),
olds AS (
    SELECT st.s, o.genre_id, o.name AS old_name, NULL AS new_name, o.pos AS old_pos, CAST(NULL AS INTEGER) AS new_pos
    FROM steps st JOIN entries o ON o.s = st.s - 1
    WHERE NOT EXISTS (SELECT 1 FROM entries n WHERE n.s = st.s AND n.genre_id = o.genre_id)),
news AS (
    SELECT st.s, n.genre_id, o.name AS old_name, n.name AS new_name, o.pos AS old_pos, n.pos AS new_pos
    FROM steps st JOIN entries n ON n.s = st.s LEFT JOIN entries o ON o.s = st.s - 1 AND o.genre_id = n.genre_id),
both_sides AS (SELECT * FROM news UNION ALL SELECT * FROM olds),
changes AS (
    SELECT *, 'added' AS change FROM both_sides WHERE old_pos IS NULL
    UNION ALL SELECT *, 'removed' FROM both_sides WHERE new_pos IS NULL
    UNION ALL SELECT *, 'renamed' FROM both_sides
              WHERE old_pos IS NOT NULL AND new_pos IS NOT NULL AND old_name IS DISTINCT FROM new_name
    UNION ALL SELECT *, 'moved' FROM both_sides WHERE old_pos IS NOT NULL AND new_pos IS NOT NULL AND old_pos <> new_pos)
SELECT seq.response_id, c.genre_id, c.change, c.old_name, c.new_name, c.old_pos, c.new_pos
FROM changes c JOIN seq USING (s)
