SELECT hold_id, loan_id,
       CASE WHEN h.isbn IS NULL OR h.copy_no IS NULL OR hold_date IS NULL THEN 'incomplete'
            WHEN loan_id IS NULL THEN 'never_lent'
            WHEN return_date <= hold_date THEN 'on_shelf'
            WHEN l.member_id = h.member_id THEN 'own_loan'
            ELSE 'out' END AS verdict
FROM holds h
LEFT JOIN loans l ON l.isbn = h.isbn AND l.copy_no = h.copy_no AND loan_date <= hold_date
QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY loan_date DESC, loan_id DESC) = 1
