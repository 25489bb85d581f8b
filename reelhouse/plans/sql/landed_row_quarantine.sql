-- Distinct landed rows that cannot feed training, with every reason that applies.
WITH rows AS (SELECT DISTINCT ON (source_file, batch_id, row_pos) * FROM landed_movies),
checked AS (
    SELECT source_file, batch_id, row_pos, id, list_filter([
        CASE WHEN NOT coalesce(regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)
                  OR try_strptime(release_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
        CASE WHEN popularity IS NULL OR isnan(popularity) THEN 'null_popularity' END,
        CASE WHEN vote_count IS NULL THEN 'null_vote_count' END,
        CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 'null_vote_average' END,
        CASE WHEN title IS NULL THEN 'null_title' END], lambda r: r IS NOT NULL) AS reasons
    FROM rows)
SELECT * FROM checked WHERE len(reasons) > 0
