WITH
-- include plans/inserts/parsed_literals.sql
SELECT row_id,
       (SELECT coalesce(max(loan_id), 0) FROM loans)
           + row_number() OVER (ORDER BY row_id) AS loan_id,
       given['isbn']::BIGINT AS isbn,
       given['copy_no']::BIGINT AS copy_no,
       given['member_id']::BIGINT AS member_id,
       if('loan_date' IN column_names, given['loan_date'], '2021-04-12')::DATE AS loan_date,
       if('due_date' IN column_names, given['due_date'], '2021-04-26')::DATE AS due_date,
       given['return_date']::DATE AS return_date,
       if('amount_due' IN column_names, given['amount_due'], '0')::DECIMAL(18, 2) AS amount_due
FROM parsed
WHERE target_table = 'loans' AND fault IS NULL
