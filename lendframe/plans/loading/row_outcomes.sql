-- For each record table, a "sorted_" table that has every row with its outcome in the load.
sorted_members AS (
    SELECT *, CASE WHEN first_name || last_name || street_no || street || city IS NULL
                       THEN 'not_null'
                   WHEN length(rtrim(postal_code, ' ')) > 7 THEN 'check'
                   ELSE 'loaded' END AS outcome
    FROM members
), sorted_books AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY isbn) > 1 THEN 'repeat'
                   WHEN title || genre || edition_year || publisher || shelf_mark IS NULL
                       THEN 'not_null'
                   ELSE 'loaded' END AS outcome
    FROM books
), sorted_authors AS (
    SELECT *, if(author_first_name || author_last_name IS NULL, 'not_null', 'loaded') AS outcome
    FROM authors
),
loaded_members AS (FROM sorted_members WHERE outcome = 'loaded'),
loaded_books AS (FROM sorted_books WHERE outcome = 'loaded'),
loaded_authors AS (FROM sorted_authors WHERE outcome = 'loaded'),
sorted_copies AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY isbn, copy_no) > 1 THEN 'repeat'
                   WHEN isbn IS NULL OR copy_no IS NULL THEN 'not_null'
                   WHEN isbn NOT IN (SELECT isbn FROM loaded_books) THEN 'foreign_key'
                   ELSE 'loaded' END AS outcome
    FROM copies
), sorted_book_authors AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY author_id, isbn) > 1 THEN 'repeat'
                   WHEN author_id IS NULL OR isbn IS NULL THEN 'not_null'
                   WHEN isbn NOT IN (SELECT isbn FROM loaded_books)
                     OR author_id NOT IN (SELECT author_id FROM loaded_authors) THEN 'foreign_key'
                   ELSE 'loaded' END AS outcome
    FROM book_authors
), activity AS (
    SELECT 'loans' AS table_name, loan_id AS id, isbn, copy_no, member_id, loan_date AS day,
           due_date <= loan_date OR return_date <= loan_date AS bad_value,
           return_date IS NULL AS is_open, return_date - due_date AS days_late
    FROM loans
    UNION ALL
    SELECT 'holds', hold_id, isbn, copy_no, member_id, hold_date,
           status NOT IN ('active', 'cancelled', 'fulfilled'), false, NULL
    FROM holds
), checked_activity AS (
    SELECT *, isbn IS NOT NULL AND copy_no IS NOT NULL AS has_copy,
           CASE WHEN bad_value THEN 'check'
                WHEN member_id IS NOT NULL
                 AND member_id NOT IN (SELECT member_id FROM loaded_members) THEN 'foreign_key'
                WHEN has_copy AND NOT EXISTS (
                    FROM sorted_copies c
                    WHERE c.outcome = 'loaded' AND c.isbn = a.isbn AND c.copy_no = a.copy_no
                ) THEN 'foreign_key' END AS own_fault
    FROM activity a
), keyed_activity AS (
    SELECT *, coalesce(own_fault, CASE
               WHEN has_copy AND member_id IS NOT NULL AND day IS NOT NULL
                AND id > min(id) OVER (
                    PARTITION BY table_name, own_fault, isbn, copy_no, member_id, day)
               THEN 'business_key' END) AS fault
    FROM checked_activity
), sorted_activity AS (
    SELECT *, coalesce(fault, CASE
               WHEN has_copy AND is_open
                AND id > min(id) OVER (PARTITION BY fault, is_open, isbn, copy_no)
               THEN 'one_open' ELSE 'loaded' END) AS outcome
    FROM keyed_activity
), row_outcomes AS (
    SELECT table_name, outcome FROM sorted_activity
    UNION ALL SELECT 'members', outcome FROM sorted_members
    UNION ALL SELECT 'books', outcome FROM sorted_books
    UNION ALL SELECT 'authors', outcome FROM sorted_authors
    UNION ALL SELECT 'copies', outcome FROM sorted_copies
    UNION ALL SELECT 'book_authors', outcome FROM sorted_book_authors
)
