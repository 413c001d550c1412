SELECT loan_id,
       if(overdue, DATE '2021-04-26', due_date) AS due_date,
       (amount_due + if(overdue, 0.50 * (DATE '2021-04-12' - l.due_date), 0))::DECIMAL(18, 2)
           AS amount_due,
       overdue AS renewed
FROM (SELECT *, coalesce(return_date IS NULL AND due_date < DATE '2021-04-12', false) AS overdue
      FROM loans) l
