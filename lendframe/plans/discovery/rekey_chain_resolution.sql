-- Walks backwards from the ends of the paths, so the keys that are never reached are circular.
WITH RECURSIVE links AS (
    SELECT target_table,
           CASE target_table WHEN 'members' THEN member_id WHEN 'authors' THEN author_id
                             WHEN 'books' THEN isbn END AS old_key,
           CASE target_table WHEN 'members' THEN new_member_id WHEN 'authors' THEN new_author_id
                             WHEN 'books' THEN new_isbn END AS new_key
    FROM key_changes
    WHERE kind = 'rekey' AND old_key IS NOT NULL AND new_key IS NOT NULL
    QUALIFY change_id = min(change_id) OVER (PARTITION BY target_table, old_key)
), paths (target_table, old_key, final_key, hops) AS (
    SELECT target_table, old_key, new_key, 1 FROM links l
    WHERE NOT EXISTS (FROM links n WHERE n.target_table = l.target_table AND n.old_key = l.new_key)
    UNION ALL
    SELECT l.target_table, l.old_key, final_key, hops + 1
    FROM paths p JOIN links l ON l.target_table = p.target_table AND l.new_key = p.old_key
)
SELECT target_table, old_key, final_key, hops, final_key IS NULL AS circular
FROM links
LEFT JOIN paths USING (target_table, old_key)
