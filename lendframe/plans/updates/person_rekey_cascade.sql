WITH candidates AS (
    SELECT change_id, target_table, member_id AS old_id, new_member_id AS new_id FROM key_changes
    WHERE kind = 'rekey' AND target_table = 'members'
      AND member_id IN (SELECT member_id FROM members)
      AND new_member_id NOT IN (SELECT member_id FROM members)
    UNION ALL
    SELECT change_id, target_table, author_id, new_author_id FROM key_changes
    WHERE kind = 'rekey' AND target_table = 'authors'
      AND author_id IN (SELECT author_id FROM authors)
      AND new_author_id NOT IN (SELECT author_id FROM authors)
), firsts AS (
    FROM candidates QUALIFY change_id = min(change_id) OVER (PARTITION BY target_table, old_id)
), moves AS (
    FROM firsts QUALIFY change_id = min(change_id) OVER (PARTITION BY target_table, new_id)
), holders (table_name, row_id, target_table, old_id) AS (
    SELECT 'loans', loan_id, 'members', member_id FROM loans
    UNION SELECT 'holds', hold_id, 'members', member_id FROM holds
    UNION SELECT 'members', NULL, 'members', member_id FROM members
    UNION SELECT 'book_authors', isbn, 'authors', author_id FROM book_authors
    UNION SELECT 'authors', NULL, 'authors', author_id FROM authors
)
SELECT table_name, row_id, old_id, new_id FROM holders JOIN moves USING (target_table, old_id)
