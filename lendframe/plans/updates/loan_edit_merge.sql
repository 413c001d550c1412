WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY edit_id) AS turn
    FROM (SELECT DISTINCT * FROM loan_edits)
), states AS (
    SELECT loan_id, loan_date, due_date, return_date, amount_due,
           0::BIGINT AS done, 0::BIGINT AS accepted
    FROM loans
    SEMI JOIN edits USING (loan_id)
    UNION ALL
    SELECT loan_id, loan_date, if(bad, due_date, next_due), if(bad, return_date, next_return),
           CASE WHEN bad THEN amount_due
                WHEN return_date IS NULL AND days > 0 THEN amount_due + 0.50 * days
                ELSE coalesce(new_amount_due, amount_due) END,
           turn, accepted + if(bad, 0, 1)
    FROM (SELECT *, coalesce(new_due_date, due_date) AS next_due,
                 coalesce(new_return_date, return_date) AS next_return,
                 next_due <= loan_date OR next_return <= loan_date AS bad,
                 day(next_return) - day(next_due) AS days
          FROM states JOIN edits USING (loan_id)
          WHERE turn = done + 1)
)
SELECT loan_id, due_date, return_date, amount_due,
       accepted AS accepted_edits, done - accepted AS rejected_edits
FROM states
QUALIFY done = max(done) OVER (PARTITION BY loan_id)
