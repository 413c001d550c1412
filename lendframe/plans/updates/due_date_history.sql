WITH moves AS (
    SELECT DISTINCT loan_id, edited_at, edit_id, new_due_date AS due_date
    FROM loan_edits
    SEMI JOIN loans USING (loan_id)
    WHERE new_due_date IS NOT NULL
), timeline AS (
    FROM moves
    UNION ALL
    SELECT loan_id, NULL, NULL, due_date FROM loans SEMI JOIN moves USING (loan_id)
), changes AS (
    FROM timeline
    QUALIFY edit_id IS NULL OR due_date IS DISTINCT FROM
        lag(due_date) OVER (PARTITION BY loan_id ORDER BY edited_at NULLS FIRST, edit_id)
)
SELECT loan_id, row_number() OVER in_order::INTEGER AS version_no, due_date,
       edited_at AS valid_from, lead(edited_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY loan_id ORDER BY edited_at NULLS FIRST, edit_id)
