WITH lent AS (
    SELECT member_id, count(*) AS total,
           count(*) FILTER (return_date < DATE '2020-04-12' AND amount_due = 0) AS unlinked
    FROM loans WHERE member_id IS NOT NULL GROUP BY member_id
), held AS (
    SELECT member_id, count(*) AS total,
           count(*) FILTER (hold_date < DATE '2020-04-12' AND status IN ('cancelled', 'fulfilled'))
               AS unlinked
    FROM holds WHERE member_id IS NOT NULL GROUP BY member_id
), counted AS (
    SELECT member_id, members.member_id IS NOT NULL AS is_member,
           coalesce(lent.unlinked, 0) AS loans_unlinked,
           coalesce(lent.total - lent.unlinked, 0) AS loans_kept,
           coalesce(held.unlinked, 0) AS holds_unlinked,
           coalesce(held.total - held.unlinked, 0) AS holds_kept
    FROM members FULL JOIN lent USING (member_id) FULL JOIN held USING (member_id)
)
SELECT member_id,
       CASE WHEN NOT is_member THEN 'unknown'
            WHEN loans_unlinked + holds_unlinked > 0 AND loans_kept + holds_kept = 0 THEN 'removed'
            ELSE 'kept' END AS outcome,
       loans_unlinked, loans_kept, holds_unlinked, holds_kept
FROM counted
