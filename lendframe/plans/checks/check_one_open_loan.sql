SELECT loan_id, isbn, copy_no, count(*) OVER (PARTITION BY isbn, copy_no) AS open_count
FROM loans
WHERE return_date IS NULL AND isbn IS NOT NULL AND copy_no IS NOT NULL
QUALIFY open_count > 1
