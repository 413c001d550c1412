SELECT DISTINCT request_id, sent_at::DATE AS sent_date, kind,
       CASE WHEN kind NOT IN ('checkout', 'hold', 'return') THEN 'bad_kind'
            WHEN isbn IS NULL OR copy_no IS NULL THEN 'no_copy'
            WHEN kind IN ('checkout', 'hold') AND member_id IS NULL THEN 'no_member'
            ELSE 'landed' END AS route
FROM desk_requests
