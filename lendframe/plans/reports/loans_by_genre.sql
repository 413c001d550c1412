SELECT genre, count(genre) AS loan_count
FROM loans
JOIN (SELECT DISTINCT isbn, genre FROM books) USING (isbn)
WHERE loan_date >= DATE '2021-01-01'
GROUP BY genre
ORDER BY loan_count DESC
