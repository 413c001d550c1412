SELECT isbn, copy_no, if(kind = 'checkout', 'out', 'in') AS whereabouts,
       if(kind = 'checkout', member_id, NULL) AS member_id, request_id, sent_at
FROM desk_requests
WHERE isbn IS NOT NULL AND copy_no IS NOT NULL
  AND (kind = 'return'
       OR kind = 'checkout' AND (return_date IS NULL OR list_contains(omitted, 'return_date')))
QUALIFY row_number() OVER (PARTITION BY isbn, copy_no ORDER BY sent_at DESC, request_id DESC) = 1
