SELECT genre, date_trunc('month', loan_date)::DATE AS loan_month,
       count(*) AS loan_count, max(loan_id) AS last_loan_id
FROM loans
JOIN (SELECT DISTINCT * FROM books) USING (isbn)
WHERE loan_date IS NOT NULL
GROUP BY ALL
