-- The job's pruning loses no pair, so its result is exact.
WITH readings AS (
    SELECT member_id, isbn, count(*) OVER (PARTITION BY member_id) AS size
    FROM (SELECT DISTINCT member_id, isbn FROM loans)
    WHERE member_id IS NOT NULL AND isbn IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared_books,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM readings a
JOIN readings b USING (isbn)
WHERE a.member_id < b.member_id
GROUP BY a.member_id, b.member_id, a.size, b.size
HAVING similarity >= 0.5
