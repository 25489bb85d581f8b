-- Per request day: distinct requests, those logged over an hour late, and the largest delay.
WITH fetches AS (SELECT DISTINCT fetch_id, requested_at, received_at FROM listing_pages)
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE received_at - requested_at > INTERVAL 1 HOUR) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM fetches GROUP BY 1
