WITH
-- include plans/inserts/parsed_literals.sql
SELECT row_id, target_table, coalesce(fault, 'loaded') AS outcome,
       CASE WHEN fault IS NULL AND target_table IN ('members', 'authors', 'loans', 'holds')
            THEN row_number() OVER (PARTITION BY target_table, fault ORDER BY row_id) END AS new_id
FROM parsed
