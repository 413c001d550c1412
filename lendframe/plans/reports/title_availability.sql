WITH states AS (
    SELECT DISTINCT isbn, copy_no,
           CASE WHEN EXISTS (FROM loans l WHERE l.isbn = c.isbn AND l.copy_no = c.copy_no
                                            AND return_date IS NULL) THEN 'on_loan'
                WHEN EXISTS (FROM holds h WHERE h.isbn = c.isbn AND h.copy_no = c.copy_no
                                            AND status = 'active') THEN 'reserved'
                ELSE 'available' END AS state
    FROM copies c
    WHERE copy_no IS NOT NULL
)
SELECT b.isbn,
       count(state) AS owned,
       count(*) FILTER (state = 'on_loan') AS on_loan,
       count(*) FILTER (state = 'reserved') AS reserved,
       count(*) FILTER (state = 'available') AS available,
       (SELECT count(*) FROM holds h WHERE h.isbn = b.isbn AND status = 'active') AS active_holds
FROM (SELECT DISTINCT isbn FROM books) b
LEFT JOIN states USING (isbn)
GROUP BY b.isbn
