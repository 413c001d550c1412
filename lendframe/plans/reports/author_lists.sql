-- The names of each isbn's known authors.
SELECT isbn,
       string_agg(author_first_name || ' ' || author_last_name, '; '
                  ORDER BY author_first_name, author_last_name) AS names
FROM (SELECT DISTINCT * FROM book_authors)
JOIN authors USING (author_id)
GROUP BY isbn
