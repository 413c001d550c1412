WITH editions AS (SELECT DISTINCT * FROM books),
labels (column_name, spelling) AS (
    SELECT 'genre', genre FROM editions
    UNION ALL SELECT 'publisher', publisher FROM editions
    UNION ALL SELECT 'city', city FROM members
), counts AS (
    SELECT column_name, spelling, count(*) AS row_count,
           trim(regexp_replace(lower(strip_accents(spelling)), ' +', ' ', 'g'), ' ') AS folded
    FROM labels
    WHERE spelling IS NOT NULL
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, row_count,
       if(column_name = 'genre', regexp_replace(folded, 's$', ''), folded) AS match_key,
       first(spelling) OVER (PARTITION BY column_name, match_key
                             ORDER BY row_count DESC, spelling) AS preferred
FROM counts
