SELECT sent_at::DATE AS sent_date, genre, count(DISTINCT request_id) AS checkout_count
FROM desk_requests
JOIN books USING (isbn)
WHERE kind = 'checkout'
GROUP BY ALL
