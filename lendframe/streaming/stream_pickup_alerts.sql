WITH returned AS (
    SELECT isbn, copy_no, min(request_id) AS request_id
    FROM desk_requests
    WHERE kind = 'return'
    GROUP BY ALL
)
SELECT hold_id, member_id, isbn, copy_no, request_id, count(*) OVER queue - 1 AS others_waiting
FROM holds
JOIN returned USING (isbn, copy_no)
WHERE status = 'active' AND member_id IS NOT NULL
WINDOW queue AS (PARTITION BY isbn, copy_no)
QUALIFY row_number() OVER (queue ORDER BY hold_date NULLS LAST, hold_id) = 1
