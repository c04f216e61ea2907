-- The lines of the closed seasons and of the stored sheets, the latter with file and row number.
-- uses: sheet_lines
SELECT * FROM book_lines UNION ALL BY NAME SELECT * FROM sheet_lines
