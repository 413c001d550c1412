WITH used AS (
    SELECT DISTINCT member_id, loan_date, isbn,
           count(DISTINCT member_id) OVER (PARTITION BY isbn) AS borrowers
    FROM loans
    WHERE isbn IS NOT NULL AND member_id IS NOT NULL AND loan_date IS NOT NULL
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(DISTINCT member_id) AS member_count,
       member_count / a.borrowers AS share_of_a, member_count / b.borrowers AS share_of_b
FROM used a
JOIN used b USING (member_id, loan_date)
WHERE a.isbn < b.isbn
GROUP BY a.isbn, b.isbn, a.borrowers, b.borrowers
HAVING member_count >= 3
