WITH all_keys (table_name, key_1, key_2, incomplete) AS (
    SELECT 'copies', isbn, copy_no, isbn IS NULL OR copy_no IS NULL FROM copies
    UNION ALL
    SELECT 'book_authors', author_id, isbn, author_id IS NULL OR isbn IS NULL FROM book_authors
    UNION ALL SELECT 'members', member_id, NULL, member_id IS NULL FROM members
    UNION ALL SELECT 'books', isbn, NULL, isbn IS NULL FROM books
    UNION ALL SELECT 'authors', author_id, NULL, author_id IS NULL FROM authors
    UNION ALL SELECT 'loans', loan_id, NULL, loan_id IS NULL FROM loans
    UNION ALL SELECT 'holds', hold_id, NULL, hold_id IS NULL FROM holds
)
SELECT table_name, key_1, key_2, if(incomplete, 'null', 'duplicate') AS problem,
       count(*) AS row_count
FROM all_keys
GROUP BY table_name, key_1, key_2, incomplete
HAVING incomplete OR count(*) > 1
