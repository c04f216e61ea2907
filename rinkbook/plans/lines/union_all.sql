-- The lines of the closed seasons and of the stored sheets.
-- uses: lines_table
SELECT * FROM book_lines UNION ALL BY NAME SELECT * FROM lines_table
