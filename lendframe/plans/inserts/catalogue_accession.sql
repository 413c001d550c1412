-- Rows with one key have the same parents, so the first complete row of a key decides for all.
WITH
-- include plans/inserts/parsed_literals.sql
, typed AS (
    SELECT row_id, target_table, given['isbn']::BIGINT AS isbn,
           coalesce(given['copy_no'], given['author_id'], '0')::BIGINT AS part,
           CASE WHEN fault IS NOT NULL THEN 'unreadable'
                WHEN coalesce(list_count(map_values(given)), 0) < len(allowed) THEN 'not_null'
           END AS own
    FROM parsed
    JOIN table_columns USING (target_table)
    WHERE target_table IN ('books', 'copies', 'book_authors')
), stored_keys (target_table, isbn, part) AS (
    SELECT 'books', isbn, 0 FROM books
    UNION ALL SELECT 'copies', isbn, copy_no FROM copies
    UNION ALL SELECT 'book_authors', isbn, author_id FROM book_authors
), all_books AS (
    SELECT isbn FROM books UNION SELECT isbn FROM typed WHERE target_table = 'books' AND own IS NULL
)
SELECT row_id, target_table,
       CASE WHEN own IS NOT NULL THEN own
            WHEN EXISTS (FROM stored_keys s WHERE s.target_table = t.target_table
                           AND s.isbn = t.isbn AND s.part = t.part) THEN 'duplicate_key'
            WHEN isbn NOT IN (FROM all_books) THEN 'foreign_key'
            WHEN target_table = 'book_authors' AND part NOT IN (SELECT author_id FROM authors)
                THEN 'foreign_key'
            WHEN row_id > min(row_id) OVER (PARTITION BY own, target_table, isbn, part)
                THEN 'duplicate_key' END AS reject_reason
FROM typed t
