WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'books', * FROM (SELECT COLUMNS(*)::VARCHAR FROM books)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'authors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM authors)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'copies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM copies)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'book_authors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM book_authors)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loans', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'holds', * FROM (SELECT COLUMNS(*)::VARCHAR FROM holds)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count,
       max(length(content)) FILTER (column_name IN (
           'first_name', 'last_name', 'street', 'city', 'postal_code', 'title', 'genre',
           'publisher', 'shelf_mark', 'author_first_name', 'author_last_name', 'status'
       ))::INTEGER AS max_length
FROM cells
GROUP BY table_name, column_name
