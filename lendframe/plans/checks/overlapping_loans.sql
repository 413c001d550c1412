WITH loan_days AS (
-- include plans/reports/days_out.sql
)
SELECT a.loan_id AS loan_id_a, b.loan_id AS loan_id_b, isbn, copy_no,
       min(day) AS first_day, count(*)::INTEGER AS overlap_days
FROM loan_days a
JOIN loan_days b USING (isbn, copy_no, day)
WHERE a.loan_id < b.loan_id
GROUP BY ALL
