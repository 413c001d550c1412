WITH flags AS (
    SELECT 'members' AS table_name, member_id AS row_id,
           unnest(['first_name', 'last_name', 'street_no', 'street', 'city']) AS column_name,
           unnest([first_name, last_name, street_no::VARCHAR, street, city]) AS content
    FROM members
    UNION ALL
    SELECT 'books', isbn,
           unnest(['title', 'genre', 'edition_year', 'publisher', 'shelf_mark']),
           unnest([title, genre, edition_year::VARCHAR, publisher, shelf_mark])
    FROM books
    UNION ALL
    SELECT 'authors', author_id,
           unnest(['author_first_name', 'author_last_name']),
           unnest([author_first_name, author_last_name])
    FROM authors
)
SELECT DISTINCT table_name, row_id, column_name FROM flags WHERE content IS NULL
