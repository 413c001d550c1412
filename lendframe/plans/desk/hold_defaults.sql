-- Each hold request once, with its status filled in.
SELECT DISTINCT request_id, isbn, copy_no, member_id, hold_date,
       if(list_contains(omitted, 'status'), 'active', status) AS status
FROM desk_requests
WHERE kind = 'hold'
