WITH used AS (
    FROM loans
    WHERE loan_date <= DATE '2021-04-12' AND (return_date IS NULL OR return_date > loan_date)
), calendar AS (
    SELECT first_day + unnest(range(DATE '2021-04-13' - first_day))::INTEGER AS calendar_date
    FROM (SELECT min(loan_date) AS first_day FROM used)
)
SELECT calendar_date,
       count(*) FILTER (loan_date = calendar_date) AS lent,
       count(*) FILTER (return_date = calendar_date) AS returned,
       count(loan_id) FILTER (return_date IS DISTINCT FROM calendar_date) AS loans_out,
       count(*) FILTER (return_date IS DISTINCT FROM calendar_date
                        AND due_date < calendar_date) AS overdue
FROM calendar
LEFT JOIN used ON calendar_date BETWEEN loan_date AND coalesce(return_date, DATE '2021-04-12')
GROUP BY calendar_date
