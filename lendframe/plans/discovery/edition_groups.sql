WITH described AS (
    SELECT isbn,
           trim(regexp_replace(lower(strip_accents(title)), ' +', ' ', 'g'), ' ') AS folded,
           (SELECT list(DISTINCT author_id ORDER BY author_id) FROM book_authors a
            WHERE a.isbn = b.isbn AND author_id IS NOT NULL) AS author_ids,
           (SELECT count(*) FROM loans l WHERE l.isbn = b.isbn) AS lent
    FROM (SELECT DISTINCT * FROM books) b
)
SELECT isbn, min(isbn) OVER alike AS work_isbn, count(*) OVER alike AS edition_count,
       sum(lent) OVER alike::BIGINT AS work_loans
FROM described
WINDOW alike AS (
    PARTITION BY folded, author_ids, if(folded <> '' AND author_ids IS NOT NULL, NULL, isbn)
)
