WITH
-- include plans/loading/row_outcomes.sql
, loaded_activity AS (FROM sorted_activity WHERE outcome = 'loaded')
, authored AS (SELECT isbn FROM sorted_book_authors WHERE outcome = 'loaded')
, record_tables AS (
    SELECT unnest(['members', 'books', 'authors', 'copies', 'book_authors', 'loans', 'holds'])
        AS output_name
)
SELECT output_name, count(outcome) AS row_count, NULL::BIGINT AS total
FROM record_tables
LEFT JOIN row_outcomes ON table_name = output_name AND outcome = 'loaded'
GROUP BY output_name
UNION ALL
SELECT 'loans_by_genre', count(DISTINCT genre), count(*)
FROM loaded_activity
JOIN loaded_books USING (isbn)
WHERE table_name = 'loans' AND day >= DATE '2021-01-01'
UNION ALL
SELECT 'repeat_holders', count(DISTINCT member_id), count(member_id)
FROM (FROM loaded_activity WHERE table_name = 'holds'
      QUALIFY count(*) OVER (PARTITION BY member_id) > 1)
UNION ALL
SELECT 'late_returns', count(*), coalesce(sum(days_late), 0)::BIGINT
FROM loaded_activity
SEMI JOIN authored USING (isbn)
WHERE days_late > 0 AND member_id IS NOT NULL
UNION ALL
SELECT 'catalogue', count(DISTINCT isbn), count(*)
FROM sorted_copies
SEMI JOIN authored USING (isbn)
WHERE outcome = 'loaded'
