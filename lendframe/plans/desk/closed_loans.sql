-- Each stored open loan with the first return that is valid for its copy.
SELECT loan_id, request_id, sent_at::DATE AS return_date, l.due_date, l.amount_due AS old_amount
FROM loans l
JOIN desk_requests r USING (isbn, copy_no)
WHERE kind = 'return' AND l.return_date IS NULL
  AND NOT EXISTS (FROM loans o WHERE o.isbn = r.isbn AND o.copy_no = r.copy_no
                                 AND o.return_date IS NULL AND o.loan_date >= r.sent_at::DATE)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY request_id) = 1
