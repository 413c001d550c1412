WITH batch AS (
-- include plans/desk/checkout_defaults.sql
), counted AS (
    SELECT request_id, member_id,
           (SELECT count(*) FROM loans l
            WHERE l.member_id = b.member_id AND l.return_date IS NULL) AS on_record,
           (SELECT count(*) FROM batch e
            WHERE e.member_id = b.member_id AND e.return_date IS NULL
              AND e.request_id < b.request_id) AS earlier
    FROM batch b
)
SELECT request_id, member_id, greatest(on_record, least(on_record + earlier, 10)) AS open_before,
       open_before >= 10 AS rejected
FROM counted
