-- Every loan once for each day on which it was out.
SELECT *,
       loan_date + unnest(range(least(return_date, DATE '2021-04-13') - loan_date))::INTEGER AS day
FROM loans
