WITH facts AS (
    SELECT *, year(loan_date)::INTEGER AS loan_year
    FROM loans
    LEFT JOIN (SELECT DISTINCT * FROM books) USING (isbn)
    LEFT JOIN members USING (member_id)
)
SELECT grouping(genre, city, loan_year)::INTEGER AS rollup_level, genre, city, loan_year,
       count(*) AS loan_count,
       count(DISTINCT member_id) AS borrowers,
       count(*) FILTER (return_date > due_date) AS late_count,
       coalesce(sum(amount_due), 0)::DECIMAL(28, 2) AS amount_total
FROM facts
GROUP BY CUBE (genre, city, loan_year)
HAVING count(*) > 0
