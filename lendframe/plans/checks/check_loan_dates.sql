SELECT loan_id, 'due_date' AS column_name, (due_date - loan_date)::INTEGER AS days_after_loan
FROM loans
WHERE due_date <= loan_date
UNION ALL
SELECT loan_id, 'return_date', (return_date - loan_date)::INTEGER
FROM loans
WHERE return_date <= loan_date
