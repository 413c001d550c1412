WITH
-- include plans/inserts/parsed_literals.sql
SELECT row_id, column_name, target_table, expected_type, literal_text FROM cells WHERE NOT converts
