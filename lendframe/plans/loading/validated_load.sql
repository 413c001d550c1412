WITH broken_keys AS (
-- include plans/checks/check_primary_key.sql
), repeated AS (
-- include plans/checks/check_business_key.sql
), rivals AS (
-- include plans/checks/check_one_open_loan.sql
), needless_holds AS (
-- include plans/checks/hold_requires_loan.sql
), activity AS (
    SELECT 'loans' AS table_name, isbn, copy_no, member_id,
           count(*) FILTER (return_date IS NULL) OVER (
               PARTITION BY member_id ORDER BY loan_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 10 AS at_cap
    FROM loans
    UNION ALL
    SELECT 'holds', isbn, copy_no, member_id,
           count(*) FILTER (status = 'active') OVER (
               PARTITION BY member_id ORDER BY hold_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 3
    FROM holds
), findings (table_name, rule_name, bad) AS (
    SELECT table_name, 'primary_key', row_count FROM broken_keys
    UNION ALL
    SELECT unnest(['members', 'books', 'authors', 'copies', 'book_authors', 'loans', 'holds']),
           'primary_key', 0
    UNION ALL SELECT 'loans', unnest(['business_key', 'foreign_key', 'cap']), 0
    UNION ALL SELECT 'holds', unnest(['business_key', 'foreign_key', 'cap']), 0
    UNION ALL
    SELECT 'members', 'not_null', count(*) FROM members
    WHERE first_name || last_name || street_no || street || city IS NULL
    UNION ALL
    SELECT 'books', 'not_null', count(*) FROM books
    WHERE isbn || title || genre || edition_year || publisher || shelf_mark IS NULL
    UNION ALL
    SELECT 'authors', 'not_null', count(*) FROM authors
    WHERE author_first_name || author_last_name IS NULL
    UNION ALL
    SELECT 'members', 'max_length', count(*) FROM members WHERE length(rtrim(postal_code, ' ')) > 7
    UNION ALL
    SELECT 'copies', 'foreign_key', count(*) FROM copies ANTI JOIN books USING (isbn)
    WHERE isbn IS NOT NULL
    UNION ALL
    SELECT 'book_authors', 'foreign_key', count(*) FROM book_authors
    WHERE (isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM books WHERE isbn IS NOT NULL))
       OR (author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors))
    UNION ALL
    SELECT table_name, 'foreign_key', 1 FROM activity a
    WHERE (member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members))
       OR (isbn IS NOT NULL AND copy_no IS NOT NULL
           AND NOT EXISTS (FROM copies c WHERE c.isbn = a.isbn AND c.copy_no = a.copy_no))
    UNION ALL SELECT table_name, 'cap', 1 FROM activity WHERE at_cap AND member_id IS NOT NULL
    UNION ALL SELECT table_name, 'business_key', 1 FROM repeated
    UNION ALL
    SELECT 'loans', 'dates', count(*) FROM loans
    WHERE due_date <= loan_date OR return_date <= loan_date
    UNION ALL SELECT 'loans', 'one_open', count(*) FROM rivals
    UNION ALL
    SELECT 'holds', 'status', count(*) FROM holds
    WHERE status NOT IN ('active', 'cancelled', 'fulfilled')
    UNION ALL SELECT 'holds', 'not_out', count(*) FROM needless_holds
)
SELECT table_name, rule_name, sum(bad)::BIGINT AS bad_rows, sum(sum(bad)) OVER () = 0 AS committed
FROM findings
GROUP BY table_name, rule_name
