-- The typed tables take the names of the record tables, so the included query checks them.
WITH
-- include plans/inserts/parsed_literals.sql
, readable AS (
    SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY row_id) AS id,
           given['isbn']::BIGINT AS isbn, given['copy_no']::BIGINT AS copy_no,
           given['member_id']::BIGINT AS member_id
    FROM parsed
    WHERE fault IS NULL
), members AS (
    SELECT id AS member_id, given['first_name'] AS first_name, given['last_name'] AS last_name,
           given['street_no'] AS street_no, given['street'] AS street, given['city'] AS city,
           given['postal_code'] AS postal_code
    FROM readable WHERE target_table = 'members'
), books AS (
    SELECT isbn, given['title'] AS title, given['genre'] AS genre,
           given['edition_year'] AS edition_year, given['publisher'] AS publisher,
           given['shelf_mark'] AS shelf_mark
    FROM readable WHERE target_table = 'books'
), authors AS (
    SELECT id AS author_id, given['author_first_name'] AS author_first_name,
           given['author_last_name'] AS author_last_name
    FROM readable WHERE target_table = 'authors'
), copies AS (
    SELECT isbn, copy_no FROM readable WHERE target_table = 'copies'
), book_authors AS (
    SELECT given['author_id']::BIGINT AS author_id, isbn
    FROM readable WHERE target_table = 'book_authors'
), loans AS (
    SELECT id AS loan_id, isbn, copy_no, member_id,
           if('loan_date' IN column_names, given['loan_date'], '2021-04-12')::DATE AS loan_date,
           if('due_date' IN column_names, given['due_date'], '2021-04-26')::DATE AS due_date,
           given['return_date']::DATE AS return_date
    FROM readable WHERE target_table = 'loans'
), holds AS (
    SELECT id AS hold_id, isbn, copy_no, member_id, given['hold_date']::DATE AS hold_date,
           if('status' IN column_names, given['status'], 'active') AS status
    FROM readable WHERE target_table = 'holds'
), table_report AS (
-- include plans/loading/validated_load.sql
), report AS (
    SELECT table_name, rule_name, bad_rows FROM table_report
    UNION ALL
    SELECT 'literal_rows', 'readable', count(fault) FROM parsed
)
SELECT *, sum(bad_rows) OVER () = 0 AS committed FROM report
