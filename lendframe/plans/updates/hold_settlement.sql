WITH served AS (
    SELECT h.*, (
        SELECT loan_id FROM loans l
        WHERE l.isbn = h.isbn AND l.copy_no = h.copy_no AND l.member_id = h.member_id
          AND loan_date BETWEEN hold_date AND DATE '2021-04-12'
        ORDER BY loan_date, loan_id LIMIT 1
    ) AS loan_id
    FROM holds h
    WHERE status = 'active'
), shelves AS (
    SELECT isbn, copy_no, count(*) > count(return_date) AS is_out, max(return_date) AS last_return
    FROM loans
    GROUP BY isbn, copy_no
), timed AS (
    SELECT hold_id, loan_id,
           CASE WHEN loan_id IS NULL AND is_out IS NOT TRUE
                THEN greatest(hold_date, last_return) END AS ready_since
    FROM served LEFT JOIN shelves USING (isbn, copy_no)
)
SELECT hold_id,
       CASE WHEN loan_id IS NOT NULL THEN 'fulfilled'
            WHEN DATE '2021-04-12' - ready_since > 14 THEN 'cancelled'
            ELSE 'active' END AS status,
       loan_id, ready_since
FROM timed
