SELECT c.request_id AS checkout_id, r.request_id AS return_id,
       (epoch_us(r.sent_at) - epoch_us(c.sent_at)) // 1000000 AS seconds_out
FROM desk_requests c
LEFT JOIN (FROM desk_requests WHERE kind = 'return') r
       ON r.isbn = c.isbn AND r.copy_no = c.copy_no
      AND r.sent_at > c.sent_at AND r.sent_at <= c.sent_at + INTERVAL 14 DAY
WHERE c.kind = 'checkout'
QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY r.sent_at, r.request_id) = 1
