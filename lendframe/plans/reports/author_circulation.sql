WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS co_authors
    FROM (SELECT DISTINCT author_id, isbn FROM book_authors JOIN authors USING (author_id))
    WHERE isbn IS NOT NULL
)
SELECT author_id,
       count(DISTINCT isbn) AS book_count,
       count(loan_id) AS loan_count,
       count(DISTINCT member_id) AS borrowers,
       coalesce(fsum(1 / co_authors) FILTER (loan_id IS NOT NULL), 0) AS shared_loans
FROM authors
LEFT JOIN links USING (author_id)
LEFT JOIN loans USING (isbn)
GROUP BY author_id
