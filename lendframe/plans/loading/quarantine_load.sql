WITH
-- include plans/loading/row_outcomes.sql
SELECT table_name, outcome, count(*) AS row_count FROM row_outcomes GROUP BY ALL
