WITH RECURSIVE links AS (
    FROM book_authors SEMI JOIN authors USING (author_id)
), pairs AS (
    SELECT DISTINCT x.author_id AS a, y.author_id AS b FROM links x JOIN links y USING (isbn)
), reach (author_id, origin) AS (
    SELECT author_id, author_id FROM authors
    WHERE author_id NOT IN (SELECT a FROM pairs WHERE b < a)
    UNION
    SELECT b, origin FROM reach JOIN pairs ON author_id = a WHERE origin < b
)
SELECT author_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach
GROUP BY author_id
