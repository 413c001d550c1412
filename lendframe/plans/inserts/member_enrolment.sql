WITH
-- include plans/inserts/parsed_literals.sql
, own_faults AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN given['first_name'] || given['last_name'] || given['street_no']
                        || given['street'] || given['city'] IS NULL THEN 'not_null'
                   WHEN length(rtrim(given['postal_code'], ' ')) > 7 THEN 'max_length' END AS own
    FROM parsed
    WHERE target_table = 'members'
), vetted AS (
    SELECT *, coalesce(own, if(count(own) OVER (PARTITION BY statement_id) > 0, 'statement', NULL))
                  AS reject_reason
    FROM own_faults
), accepted AS (
    SELECT row_id,
           (SELECT coalesce(max(member_id), 0) FROM members)
               + row_number() OVER (ORDER BY row_id) AS member_id,
           given['first_name'] AS first_name, given['last_name'] AS last_name,
           given['street_no']::INTEGER AS street_no, given['street'] AS street,
           given['apt']::INTEGER AS apt, given['city'] AS city,
           substr(given['postal_code'], 1, 7) AS postal_code
    FROM vetted
    WHERE reject_reason IS NULL
)
FROM (SELECT row_id, reject_reason FROM vetted) LEFT JOIN accepted USING (row_id)
