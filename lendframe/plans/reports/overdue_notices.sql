SELECT member_id,
       count(*) AS overdue_loans,
       max(DATE '2021-04-12' - due_date)::INTEGER AS max_days,
       (0.50 * sum(DATE '2021-04-12' - due_date)::BIGINT)::DECIMAL(18, 2) AS accrued,
       string_agg(title, '; ' ORDER BY due_date, loan_id) AS titles
FROM loans
JOIN members USING (member_id)
LEFT JOIN (SELECT DISTINCT * FROM books) USING (isbn)
WHERE return_date IS NULL AND due_date < DATE '2021-04-12'
GROUP BY member_id
