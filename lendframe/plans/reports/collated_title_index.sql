-- English has no tailoring, so its order is that of the Unicode root collation.
SELECT isbn, title,
       row_number() OVER (ORDER BY title COLLATE en NULLS LAST, isbn) AS dictionary_position,
       row_number() OVER (ORDER BY title NULLS LAST, isbn) AS binary_position
FROM (SELECT DISTINCT isbn, title FROM books)
