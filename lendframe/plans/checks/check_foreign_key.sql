WITH orphans (child_table, parent_table, key_1, key_2) AS (
    SELECT 'loans', 'copies', isbn, copy_no FROM loans ANTI JOIN copies USING (isbn, copy_no)
    UNION ALL
    SELECT 'holds', 'copies', isbn, copy_no FROM holds ANTI JOIN copies USING (isbn, copy_no)
    UNION ALL
    SELECT 'loans', 'members', member_id, NULL FROM loans ANTI JOIN members USING (member_id)
    UNION ALL
    SELECT 'holds', 'members', member_id, NULL FROM holds ANTI JOIN members USING (member_id)
    UNION ALL
    SELECT 'copies', 'books', isbn, NULL FROM copies ANTI JOIN books USING (isbn)
    UNION ALL
    SELECT 'book_authors', 'books', isbn, NULL FROM book_authors ANTI JOIN books USING (isbn)
    UNION ALL
    SELECT 'book_authors', 'authors', author_id, NULL
    FROM book_authors ANTI JOIN authors USING (author_id)
)
SELECT *, count(*) AS row_count
FROM orphans
WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR parent_table <> 'copies')
GROUP BY ALL
