SELECT l.*, title, genre, edition_year, publisher, first_name, last_name, city
FROM loans l
SEMI JOIN copies USING (isbn, copy_no)
JOIN (SELECT DISTINCT * FROM books) USING (isbn)
JOIN members USING (member_id)
