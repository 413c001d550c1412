WITH entries (table_name, row_id, isbn, copy_no, member_id, day) AS (
    SELECT 'loans', loan_id, isbn, copy_no, member_id, loan_date FROM loans
    UNION ALL
    SELECT 'holds', hold_id, isbn, copy_no, member_id, hold_date FROM holds
)
SELECT table_name, row_id, min(row_id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM entries
WHERE isbn IS NOT NULL AND copy_no IS NOT NULL AND member_id IS NOT NULL AND day IS NOT NULL
WINDOW alike AS (PARTITION BY table_name, isbn, copy_no, member_id, day)
QUALIFY group_size > 1
