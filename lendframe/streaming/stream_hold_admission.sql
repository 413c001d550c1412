WITH batch AS (
-- include plans/desk/hold_defaults.sql
), checked AS (
    SELECT *, EXISTS (FROM loans l WHERE l.isbn = b.isbn AND l.copy_no = b.copy_no
                                     AND return_date IS NULL) AS is_out
    FROM batch b
)
SELECT request_id, member_id, CASE
    WHEN status = 'active' AND NOT is_out THEN 'not_out'
    WHEN (SELECT count(*) FROM holds h WHERE h.member_id = c.member_id AND h.status = 'active')
       + (SELECT count(*) FROM checked e
          WHERE e.member_id = c.member_id AND e.request_id < c.request_id
            AND e.status = 'active' AND e.is_out) >= 3 THEN 'hold_cap'
    ELSE 'accepted' END AS outcome
FROM checked c
