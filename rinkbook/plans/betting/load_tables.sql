-- The rows per day of the four tables that the analyses load.
-- uses: save_tables
SELECT * FROM save_tables
UNION ALL SELECT 'book_lines', game_date, count(*) FROM book_lines GROUP BY game_date
