WITH firsts AS (
    FROM key_changes k
    SEMI JOIN copies USING (isbn, copy_no)
    WHERE kind = 'rekey' AND target_table = 'copies'
      AND new_copy_no IS NOT NULL AND new_isbn IN (SELECT isbn FROM books)
      AND NOT EXISTS (FROM copies c WHERE c.isbn = k.new_isbn AND c.copy_no = k.new_copy_no)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY isbn, copy_no)
), moves AS (
    SELECT isbn AS old_isbn, copy_no AS old_copy_no, new_isbn, new_copy_no FROM firsts
    QUALIFY change_id = min(change_id) OVER (PARTITION BY new_isbn, new_copy_no)
)
SELECT 'copies' AS table_name, NULL::BIGINT AS row_id, * FROM moves
UNION ALL
SELECT 'loans', loan_id, moves.* FROM loans JOIN moves ON isbn = old_isbn AND copy_no = old_copy_no
UNION ALL
SELECT 'holds', hold_id, moves.* FROM holds JOIN moves ON isbn = old_isbn AND copy_no = old_copy_no
