WITH
-- include plans/inserts/parsed_literals.sql
, winners AS (
    SELECT given['isbn']::BIGINT AS isbn, given['title'] AS title, given['genre'] AS genre,
           given['edition_year']::INTEGER AS edition_year, given['publisher'] AS publisher,
           given['shelf_mark'] AS shelf_mark
    FROM parsed
    WHERE target_table = 'books' AND list_count(map_values(given)) = 6
    QUALIFY row_id = max(row_id) OVER (PARTITION BY isbn)
), changed AS (
    FROM winners EXCEPT FROM books
)
SELECT *, if(isbn IN (SELECT isbn FROM books), 'updated', 'inserted') AS outcome FROM changed
UNION
SELECT *, 'unchanged' FROM books ANTI JOIN changed USING (isbn)
