WITH batch AS (
-- include plans/desk/hold_defaults.sql
), everything AS (
    SELECT *, (SELECT min(request_id) - 1 FROM batch) AS request_id FROM holds
    UNION ALL BY NAME
    FROM batch
), vetted AS (
    SELECT request_id, status, CASE
        WHEN status NOT IN ('active', 'cancelled', 'fulfilled') THEN 'status'
        WHEN status = 'active'
         AND NOT EXISTS (FROM loans l WHERE l.isbn = b.isbn AND l.copy_no = b.copy_no
                                        AND return_date IS NULL) THEN 'not_out'
        WHEN (SELECT count(*) FROM everything e
              WHERE e.request_id < b.request_id AND e.member_id = b.member_id
                AND e.status = 'active') >= 3 THEN 'hold_cap'
        WHEN EXISTS (FROM everything e
                     WHERE e.request_id < b.request_id AND e.isbn = b.isbn
                       AND e.copy_no = b.copy_no AND e.member_id = b.member_id
                       AND e.hold_date = b.hold_date) THEN 'business_key'
        WHEN isbn IS NOT NULL AND copy_no IS NOT NULL
         AND NOT EXISTS (FROM copies c WHERE c.isbn = b.isbn AND c.copy_no = b.copy_no)
            THEN 'unknown_copy'
        WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
            THEN 'unknown_member' END AS reject_reason
    FROM batch b
)
SELECT *, count(reject_reason) OVER () = 0 AS committed FROM vetted
