-- Requests and failures per genre and hour of request, counting rows received by two hours after the hour.
WITH fetches AS (SELECT DISTINCT ON (fetch_id) * FROM listing_pages),
counted AS (
    SELECT *, date_trunc('hour', requested_at) AS window_start FROM fetches
    WHERE received_at <= date_trunc('hour', requested_at) + INTERVAL 3 HOUR)
SELECT window_start, genre_id, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) / count(*) AS failure_rate
FROM counted GROUP BY ALL
