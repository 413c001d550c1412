WITH loan_days AS (
-- include plans/reports/days_out.sql
), levels AS (
    SELECT member_id, day, count(*) AS lent FROM loan_days WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT member_id, max(lent) AS peak_loans, first(day ORDER BY lent DESC, day) AS peak_date,
       count(*) FILTER (lent > 10) AS days_over_cap
FROM levels
GROUP BY member_id
