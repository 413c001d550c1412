WITH requests AS (
    SELECT DISTINCT request_id, member_id, sent_at, kind
    FROM desk_requests
    WHERE kind IN ('checkout', 'hold') AND member_id IS NOT NULL
), breaks AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY member_id ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS after_break
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY member_id ORDER BY sent_at) AS visit
    FROM breaks
)
SELECT member_id, min(sent_at) AS first_at, max(sent_at) AS last_at,
       count(*) FILTER (kind = 'checkout') AS checkout_count,
       count(*) FILTER (kind = 'hold') AS hold_count
FROM numbered
GROUP BY member_id, visit
