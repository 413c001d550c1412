WITH loan_days AS (
-- include plans/reports/days_out.sql
), days AS (
    SELECT isbn, copy_no, count(DISTINCT day) AS days, max(day) AS last_day
    FROM loan_days
    GROUP BY ALL
), counts AS (
    SELECT isbn, copy_no, count(*) AS lent, max(loan_date) AS last_loan_date FROM loans GROUP BY ALL
)
SELECT isbn, copy_no, coalesce(lent, 0) AS loan_count, last_loan_date,
       coalesce(days, 0) AS days_out, coalesce(last_day < DATE '2020-04-13', true) AS idle
FROM (SELECT DISTINCT * FROM copies WHERE isbn IS NOT NULL AND copy_no IS NOT NULL)
LEFT JOIN counts USING (isbn, copy_no)
LEFT JOIN days USING (isbn, copy_no)
