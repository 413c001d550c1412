SELECT loan_id,
       (0.50 * greatest(day(return_date) - day(due_date), 0))::DECIMAL(18, 2) AS rule_fine,
       (0.50 * greatest(return_date - due_date, 0))::DECIMAL(18, 2) AS elapsed_fine,
       CASE WHEN rule_fine > elapsed_fine THEN 'over'
            WHEN rule_fine < elapsed_fine THEN 'under'
            ELSE 'same' END AS verdict,
       (amount_due::DECIMAL(19, 2) - rule_fine)::DECIMAL(19, 2) AS unexplained
FROM loans
WHERE due_date IS NOT NULL AND return_date IS NOT NULL
