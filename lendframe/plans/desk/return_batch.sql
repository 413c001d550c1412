WITH closed AS (
-- include plans/desk/closed_loans.sql
)
SELECT loan_id, request_id, return_date,
       (0.50 * greatest(day(return_date) - day(due_date), 0))::DECIMAL(18, 2) AS fine,
       (old_amount + fine)::DECIMAL(18, 2) AS amount_due
FROM closed
