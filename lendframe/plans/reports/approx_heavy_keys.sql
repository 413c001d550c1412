-- The sketch only proposes keys, so the job's result is exact.
WITH used AS (
    SELECT 'isbn' AS column_name, isbn AS key_value FROM loans
    UNION ALL
    SELECT 'member_id', member_id FROM loans
)
SELECT column_name, key_value, count(*) AS estimated_loans,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total
FROM used
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY 1000 * estimated_loans >= total
