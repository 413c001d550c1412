-- "cells" has each literal of a well-formed row, and "parsed" each row with its fault and a map
-- from column name to literal.
table_columns (target_table, allowed) AS (
    VALUES ('members', ['first_name', 'last_name', 'street_no', 'street', 'apt', 'city',
                        'postal_code']),
           ('books', ['isbn', 'title', 'genre', 'edition_year', 'publisher', 'shelf_mark']),
           ('authors', ['author_first_name', 'author_last_name']),
           ('copies', ['isbn', 'copy_no']),
           ('book_authors', ['author_id', 'isbn']),
           ('loans', ['isbn', 'copy_no', 'member_id', 'loan_date', 'due_date', 'return_date',
                      'amount_due']),
           ('holds', ['isbn', 'copy_no', 'member_id', 'hold_date', 'status'])
), shaped AS (
    SELECT r.*,
           coalesce(len(column_names) = len(literals)
                    AND len(column_names) = len(list_intersect(column_names, allowed))
                    AND allowed IS NOT NULL, false) AS well_formed
    FROM literal_rows r
    LEFT JOIN table_columns USING (target_table)
), cells AS (
    SELECT *, trim(literal_text, ' ') AS cut,
           CASE WHEN column_name IN ('street_no', 'apt', 'edition_year') THEN 'int'
                WHEN column_name IN ('isbn', 'copy_no', 'member_id', 'author_id') THEN 'bigint'
                WHEN column_name LIKE '%date' THEN 'date'
                WHEN column_name = 'amount_due' THEN 'decimal'
                WHEN column_name = 'status' THEN 'status' END AS expected_type,
           literal_text IS NULL OR CASE expected_type
               WHEN 'int' THEN regexp_full_match(cut, '[+-]?[0-9]+')
                   AND try_cast(cut AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(cut, '[+-]?[0-9]+')
                   AND try_cast(cut AS BIGINT) IS NOT NULL
               WHEN 'date' THEN regexp_full_match(cut, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND cut >= '0001' AND try_cast(cut AS DATE) IS NOT NULL
               WHEN 'decimal' THEN regexp_full_match(cut, '[+-]?[0-9]+([.][0-9]+)?')
                   AND coalesce(abs(try_cast(cut AS DECIMAL(38, 2))) < 10000000000000000, false)
               WHEN 'status' THEN literal_text IN ('active', 'cancelled', 'fulfilled')
               ELSE true END AS converts
    FROM (SELECT row_id, target_table, unnest(column_names) AS column_name,
                 unnest(literals) AS literal_text
          FROM shaped WHERE well_formed)
), parsed AS (
    SELECT row_id, statement_id, target_table, column_names,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN NOT all_convert THEN 'bad_value' END AS fault,
           if(all_convert, by_name, NULL) AS given
    FROM shaped
    LEFT JOIN (SELECT row_id, bool_and(converts) AS all_convert,
                      map_from_entries(list((column_name, literal_text))) AS by_name
               FROM cells GROUP BY row_id) USING (row_id)
)
