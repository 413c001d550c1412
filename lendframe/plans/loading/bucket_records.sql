WITH keys AS (
    SELECT 'members' AS table_name, count(*) AS n FROM members GROUP BY member_id
    UNION ALL SELECT 'authors', count(*) FROM authors GROUP BY author_id
    UNION ALL SELECT 'books', count(*) FROM books GROUP BY isbn
    UNION ALL SELECT 'book_authors', count(*) FROM book_authors GROUP BY isbn
    UNION ALL SELECT 'copies', count(*) FROM copies GROUP BY isbn, copy_no
    UNION ALL SELECT 'loans', count(*) FROM loans GROUP BY isbn, copy_no
    UNION ALL SELECT 'holds', count(*) FROM holds GROUP BY isbn, copy_no
), layout (table_name, bucket_key) AS (
    VALUES ('members', 'member_id'), ('authors', 'author_id'), ('books', 'isbn'),
           ('book_authors', 'isbn'), ('copies', 'isbn,copy_no'), ('loans', 'isbn,copy_no'),
           ('holds', 'isbn,copy_no')
)
SELECT table_name, bucket_key, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
       coalesce(max(n), 0) AS largest_key_rows
FROM layout LEFT JOIN keys USING (table_name)
GROUP BY table_name, bucket_key
