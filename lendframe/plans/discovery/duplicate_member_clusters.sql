-- levenshtein() counts bytes, so one edit is tested by cutting out a code point instead.
WITH RECURSIVE folded AS (
    SELECT member_id, street_no,
           trim(regexp_replace(lower(strip_accents(
               COLUMNS(['first_name', 'last_name', 'street', 'city']))), ' +', ' ', 'g'), ' ')
    FROM members
), neighbours AS (
    SELECT a.member_id AS a, b.member_id AS b, a.last_name AS x, b.last_name AS y,
           unnest(range(length(a.last_name) + 1)) AS cut
    FROM folded a
    JOIN folded b USING (street_no, first_name, street, city)
    WHERE a.member_id <> b.member_id
), matches AS (
    SELECT DISTINCT a, b FROM neighbours
    WHERE substr(x, 1, cut) = substr(y, 1, cut)
      AND (substr(x, cut + 2) IN (substr(y, cut + 1), substr(y, cut + 2))
           OR substr(x, cut + 1) = substr(y, cut + 2))
), reach (member_id, other) AS (
    SELECT a, a FROM matches
    UNION
    SELECT member_id, b FROM reach JOIN matches ON other = a
), clustered AS (
    SELECT member_id, min(other) AS cluster_id,
           (SELECT count(*) FROM loans l
            WHERE l.member_id = r.member_id AND return_date IS NULL) AS open_loans
    FROM reach r
    GROUP BY member_id
)
SELECT member_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       sum(open_loans) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_open_loans
FROM clustered
