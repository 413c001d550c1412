WITH firsts AS (
    FROM key_changes
    WHERE kind = 'rekey' AND target_table = 'books'
      AND isbn IN (SELECT isbn FROM books) AND new_isbn NOT IN (SELECT isbn FROM books)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY isbn)
), moves AS (
    SELECT isbn, new_isbn FROM firsts
    QUALIFY change_id = min(change_id) OVER (PARTITION BY new_isbn)
), moved_copies AS (
    FROM copies JOIN moves USING (isbn)
)
SELECT 'loans' AS table_name, loan_id AS row_id, copy_no, isbn AS old_isbn, new_isbn
FROM loans JOIN moved_copies USING (isbn, copy_no)
UNION SELECT 'holds', hold_id, copy_no, isbn, new_isbn
      FROM holds JOIN moved_copies USING (isbn, copy_no)
UNION SELECT 'copies', NULL, copy_no, isbn, new_isbn FROM moved_copies
UNION SELECT 'book_authors', author_id, NULL, isbn, new_isbn
      FROM book_authors JOIN moves USING (isbn)
UNION SELECT 'books', NULL, NULL, isbn, new_isbn FROM moves
