WITH deletions AS (
    FROM key_changes
    WHERE kind = 'delete' AND target_table IN ('members', 'authors', 'books', 'copies')
), of_members AS (
    FROM deletions SEMI JOIN members USING (member_id) WHERE target_table = 'members'
), of_authors AS (
    FROM deletions SEMI JOIN authors USING (author_id) WHERE target_table = 'authors'
), of_books AS (
    FROM deletions SEMI JOIN books USING (isbn) WHERE target_table = 'books'
), of_copies AS (
    SELECT change_id, c.* FROM deletions JOIN copies c USING (isbn, copy_no)
    WHERE target_table = 'copies'
    UNION
    SELECT change_id, c.* FROM of_books JOIN copies c USING (isbn)
), of_links AS (
    SELECT change_id, l.* FROM of_books JOIN book_authors l USING (isbn)
    UNION
    SELECT change_id, l.* FROM of_authors JOIN book_authors l USING (author_id)
), activity AS (
    SELECT isbn, copy_no, member_id, if(return_date IS NULL, 'open', 'loan') AS what, amount_due
    FROM loans
    UNION ALL
    SELECT isbn, copy_no, member_id, 'hold', NULL FROM holds
), lost AS (
    SELECT change_id, what, amount_due FROM of_members JOIN activity USING (member_id)
    UNION ALL SELECT change_id, what, amount_due FROM of_copies JOIN activity USING (isbn, copy_no)
    UNION ALL SELECT change_id, 'copy', NULL FROM of_copies
    UNION ALL SELECT change_id, 'link', NULL FROM of_links
    UNION ALL SELECT change_id, 'member', NULL FROM of_members
    UNION ALL SELECT change_id, 'author', NULL FROM of_authors
    UNION ALL SELECT change_id, 'book', NULL FROM of_books
)
SELECT change_id, target_table, count(what) > 0 AS found,
       count(*) FILTER (what = 'copy') AS copy_count,
       count(*) FILTER (what = 'link') AS link_count,
       count(*) FILTER (what IN ('loan', 'open')) AS loan_count,
       count(*) FILTER (what = 'open') AS open_loans,
       count(*) FILTER (what = 'hold') AS hold_count,
       coalesce(sum(amount_due), 0)::DECIMAL(28, 2) AS amount_due
FROM deletions
LEFT JOIN lost USING (change_id)
GROUP BY change_id, target_table
