WITH
-- include plans/inserts/parsed_literals.sql
, own_faults AS (
    SELECT *, coalesce(fault, if(given['author_first_name'] || given['author_last_name'] IS NULL,
                                 'not_null', NULL)) AS own
    FROM parsed
    WHERE target_table = 'authors'
), vetted AS (
    SELECT *, coalesce(own, if(count(own) OVER (PARTITION BY statement_id) > 0, 'statement', NULL))
                  AS reject_reason
    FROM own_faults
), accepted AS (
    SELECT row_id,
           (SELECT coalesce(max(author_id), 0) FROM authors)
               + row_number() OVER (ORDER BY row_id) AS author_id,
           given['author_first_name'] AS author_first_name,
           given['author_last_name'] AS author_last_name
    FROM vetted
    WHERE reject_reason IS NULL
)
FROM (SELECT row_id, reject_reason FROM vetted) LEFT JOIN accepted USING (row_id)
