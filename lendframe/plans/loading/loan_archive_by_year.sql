SELECT year(loan_date)::INTEGER AS loan_year,
       count(*) AS loan_count,
       count(*) - count(return_date) AS open_count,
       coalesce(sum(amount_due), 0)::DECIMAL(28, 2) AS amount_total,
       min(loan_id) AS first_loan_id,
       max(loan_id) AS last_loan_id
FROM loans
GROUP BY ALL
