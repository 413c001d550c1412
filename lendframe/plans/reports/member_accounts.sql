WITH accounts AS (
    SELECT member_id,
           (SELECT count(*) FROM loans l
            WHERE l.member_id = m.member_id AND return_date IS NULL) AS open_loans,
           (SELECT count(*) FROM loans l
            WHERE l.member_id = m.member_id AND return_date IS NULL
              AND due_date < DATE '2021-04-12') AS overdue_loans,
           (SELECT count(*) FROM holds h
            WHERE h.member_id = m.member_id AND status = 'active') AS active_holds,
           (SELECT coalesce(sum(amount_due), 0) FROM loans l
            WHERE l.member_id = m.member_id)::DECIMAL(28, 2) AS balance
    FROM members m
)
SELECT *, open_loans < 10 AS can_borrow, active_holds < 3 AS can_hold
FROM accounts
