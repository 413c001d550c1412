WITH batch AS (
-- include plans/desk/hold_defaults.sql
), counted AS (
    SELECT request_id, member_id,
           (SELECT count(*) FROM holds h
            WHERE h.member_id = b.member_id AND h.status = 'active') AS on_record,
           (SELECT count(*) FROM batch e
            WHERE e.member_id = b.member_id AND e.status = 'active'
              AND e.request_id < b.request_id) AS earlier
    FROM batch b
)
SELECT request_id, member_id, greatest(on_record, least(on_record + earlier, 3)) AS active_before,
       active_before >= 3 AS rejected
FROM counted
