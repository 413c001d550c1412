SELECT member_id, first_name, last_name, count(*) AS hold_count
FROM members
JOIN holds USING (member_id)
GROUP BY member_id, first_name, last_name
HAVING count(*) > 1
ORDER BY hold_count
