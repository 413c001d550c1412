SELECT DISTINCT request_id, isbn, copy_no, member_id,
       if(list_contains(omitted, 'loan_date'), sent_at::DATE, loan_date) AS loan_date,
       if(list_contains(omitted, 'due_date'), sent_at::DATE + 14, due_date) AS due_date,
       if(list_contains(omitted, 'return_date'), NULL, return_date) AS return_date,
       if(list_contains(omitted, 'amount_due'), 0, amount_due)::DECIMAL(18, 2) AS amount_due
FROM desk_requests
WHERE kind = 'checkout'
