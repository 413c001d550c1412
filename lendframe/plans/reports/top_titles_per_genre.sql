WITH counts AS (
    SELECT genre, year(loan_date)::INTEGER AS loan_year, isbn, title, count(*) AS loan_count
    FROM loans
    JOIN (SELECT DISTINCT * FROM books) USING (isbn)
    WHERE genre IS NOT NULL AND loan_date IS NOT NULL
    GROUP BY ALL
)
SELECT genre, loan_year,
       row_number() OVER (chart ORDER BY loan_count DESC, isbn)::INTEGER AS place,
       isbn, title, loan_count, loan_count / sum(loan_count) OVER chart AS share
FROM counts
WINDOW chart AS (PARTITION BY genre, loan_year)
QUALIFY place <= 10
