WITH author_lists AS (
-- include plans/reports/author_lists.sql
)
SELECT loan_id, title, names AS authors,
       coalesce(first_name || ' ' || last_name, '') AS member,
       (return_date - due_date)::INTEGER AS days_late,
       amount_due
FROM loans
JOIN (SELECT DISTINCT * FROM books) USING (isbn)
JOIN author_lists USING (isbn)
JOIN members USING (member_id)
WHERE return_date > due_date
ORDER BY days_late DESC
