WITH windows AS (
    SELECT request_id, kind,
           time_bucket(INTERVAL 15 MINUTE, sent_at)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM desk_requests
)
SELECT window_start, kind, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id) AS request_count
FROM windows
GROUP BY window_start, kind
