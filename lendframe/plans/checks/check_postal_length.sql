SELECT member_id, postal_code,
       if(regexp_full_match(substr(postal_code, 8), ' +'), 'cut', 'reject') AS verdict,
       if(verdict = 'cut', substr(postal_code, 1, 7), NULL) AS kept_value
FROM members
WHERE length(postal_code) > 7
