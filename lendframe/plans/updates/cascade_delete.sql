WITH named AS (FROM key_changes WHERE kind = 'delete'),
gone_members AS (
    FROM members SEMI JOIN (FROM named WHERE target_table = 'members') USING (member_id)
), gone_authors AS (
    FROM authors SEMI JOIN (FROM named WHERE target_table = 'authors') USING (author_id)
), gone_books AS (
    FROM books SEMI JOIN (FROM named WHERE target_table = 'books') USING (isbn)
), gone_copies AS (
    FROM copies SEMI JOIN (FROM named WHERE target_table = 'copies') USING (isbn, copy_no)
    UNION
    FROM copies SEMI JOIN gone_books USING (isbn)
)
SELECT 'copies' AS table_name, NULL::BIGINT AS row_id, isbn, copy_no FROM gone_copies
UNION SELECT 'members', member_id, NULL, NULL FROM gone_members
UNION SELECT 'authors', author_id, NULL, NULL FROM gone_authors
UNION SELECT 'books', NULL, isbn, NULL FROM gone_books
UNION SELECT 'book_authors', author_id, isbn, NULL
      FROM book_authors SEMI JOIN gone_books USING (isbn)
UNION SELECT 'book_authors', author_id, isbn, NULL
      FROM book_authors SEMI JOIN gone_authors USING (author_id)
UNION SELECT 'loans', loan_id, NULL, NULL FROM loans SEMI JOIN gone_members USING (member_id)
UNION SELECT 'loans', loan_id, NULL, NULL FROM loans SEMI JOIN gone_copies USING (isbn, copy_no)
UNION SELECT 'holds', hold_id, NULL, NULL FROM holds SEMI JOIN gone_members USING (member_id)
UNION SELECT 'holds', hold_id, NULL, NULL FROM holds SEMI JOIN gone_copies USING (isbn, copy_no)
