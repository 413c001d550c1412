-- Grows each frequent set by one later genre at a time, carrying the baskets that contain it.
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY member_id, year(loan_date)) AS basket, genre
    FROM loans
    JOIN books USING (isbn)
    WHERE member_id IS NOT NULL AND loan_date IS NOT NULL AND genre IS NOT NULL
), singles AS (
    SELECT genre, list(basket) AS baskets, (SELECT max(basket) FROM contents) AS total
    FROM contents
    GROUP BY genre
    HAVING 20 * count(*) >= (SELECT max(basket) FROM contents)
), frequent (genres, baskets, total) AS (
    SELECT [genre], baskets, total FROM singles
    UNION ALL
    SELECT list_append(genres, genre), list_intersect(f.baskets, s.baskets) AS common, f.total
    FROM frequent f JOIN singles s ON genre > genres[-1]
    WHERE 20 * len(common) >= f.total
)
SELECT genres, len(genres)::INTEGER AS set_size, len(baskets) AS basket_count,
       len(baskets) / total AS support
FROM frequent
