WITH batch AS (
-- include plans/desk/checkout_defaults.sql
), everything AS (
    SELECT *, (SELECT min(request_id) - 1 FROM batch) AS request_id FROM loans
    UNION ALL BY NAME
    FROM batch
), vetted AS (
    SELECT request_id, CASE
        WHEN (SELECT count(*) FROM everything e
              WHERE e.request_id < b.request_id AND e.member_id = b.member_id
                AND e.return_date IS NULL) >= 10 THEN 'loan_cap'
        WHEN due_date <= loan_date OR return_date <= loan_date THEN 'dates'
        WHEN EXISTS (FROM everything e
                     WHERE e.request_id < b.request_id AND e.isbn = b.isbn
                       AND e.copy_no = b.copy_no AND e.member_id = b.member_id
                       AND e.loan_date = b.loan_date) THEN 'business_key'
        WHEN return_date IS NULL
         AND EXISTS (FROM everything e
                     WHERE e.request_id < b.request_id AND e.isbn = b.isbn
                       AND e.copy_no = b.copy_no AND e.return_date IS NULL) THEN 'copy_out'
        WHEN isbn IS NOT NULL AND copy_no IS NOT NULL
         AND NOT EXISTS (FROM copies c WHERE c.isbn = b.isbn AND c.copy_no = b.copy_no)
            THEN 'unknown_copy'
        WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
            THEN 'unknown_member' END AS reject_reason
    FROM batch b
)
SELECT *, count(reject_reason) OVER () = 0 AS committed FROM vetted
