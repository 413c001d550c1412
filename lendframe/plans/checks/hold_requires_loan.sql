WITH open_loans AS (FROM loans WHERE return_date IS NULL)
SELECT hold_id, isbn, copy_no, member_id,
       (SELECT count(DISTINCT l.copy_no) FROM open_loans l
        WHERE l.isbn = h.isbn) AS other_copies_out
FROM holds h
ANTI JOIN open_loans USING (isbn, copy_no)
WHERE status = 'active'
