WITH clusters AS (
-- include plans/discovery/duplicate_member_clusters.sql
), activity AS (
    SELECT cluster_id, member_id, true AS is_loan, isbn, copy_no, loan_date AS day, amount_due
    FROM loans JOIN clusters USING (member_id)
    UNION ALL
    SELECT cluster_id, member_id, false, isbn, copy_no, hold_date, NULL
    FROM holds JOIN clusters USING (member_id)
), refused AS (
    SELECT cluster_id
    FROM activity a JOIN activity b USING (cluster_id, is_loan, isbn, copy_no, day)
    WHERE a.member_id <> b.member_id
), afterwards AS (
    SELECT if(cluster_id IN (FROM refused), member_id, cluster_id) AS member_id, is_loan, amount_due
    FROM activity
)
SELECT member_id, cluster_id,
       CASE WHEN cluster_id IN (FROM refused) THEN 'refused'
            WHEN member_id = cluster_id THEN 'kept' ELSE 'merged' END AS outcome,
       count(*) FILTER (is_loan) AS loan_count, count(*) FILTER (NOT is_loan) AS hold_count,
       coalesce(sum(amount_due), 0)::DECIMAL(28, 2) AS balance
FROM clusters
LEFT JOIN afterwards USING (member_id)
GROUP BY member_id, cluster_id
