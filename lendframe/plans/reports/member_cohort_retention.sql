WITH used AS (
    SELECT member_id, loan_date,
           date_trunc('month', min(loan_date) OVER (PARTITION BY member_id))::DATE AS cohort_month
    FROM loans
    JOIN members USING (member_id)
    WHERE loan_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT member_id) AS cohort_size FROM used GROUP BY cohort_month
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, loan_date)::INTEGER AS months_since,
           count(DISTINCT member_id) AS active_members
    FROM used
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_members, cohort_size,
       active_members / cohort_size AS retention
FROM active
JOIN cohorts USING (cohort_month)
