WITH waits AS (
    SELECT genre,
           (SELECT min(loan_date) FROM loans l
            WHERE l.isbn = h.isbn AND l.copy_no = h.copy_no AND l.member_id = h.member_id
              AND loan_date >= hold_date) - hold_date AS days
    FROM holds h
    JOIN (SELECT DISTINCT * FROM books) USING (isbn)
    WHERE status = 'fulfilled'
)
SELECT genre, count(*) AS hold_count, count(days) AS matched_count, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2]::INTEGER AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10]::INTEGER AS p90_days
FROM waits
GROUP BY genre
