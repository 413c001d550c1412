WITH author_lists AS (
-- include plans/reports/author_lists.sql
)
SELECT isbn, title, names AS authors, genre, edition_year, count(DISTINCT copy_no) AS copy_count
FROM books
JOIN author_lists USING (isbn)
JOIN copies USING (isbn)
GROUP BY ALL
ORDER BY title NULLS LAST
