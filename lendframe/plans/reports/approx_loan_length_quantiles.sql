-- Lengths are whole days, so the job's histogram gives the exact quantiles.
WITH lengths AS (
    SELECT genre, list_sort(list((return_date - loan_date)::INTEGER)) AS days
    FROM loans
    JOIN (SELECT DISTINCT * FROM books) USING (isbn)
    WHERE return_date > loan_date
    GROUP BY genre
)
SELECT genre, len(days) AS loan_count,
       days[(50 * loan_count + 99) // 100] AS p50_days,
       days[(90 * loan_count + 99) // 100] AS p90_days,
       days[(99 * loan_count + 99) // 100] AS p99_days
FROM lengths
