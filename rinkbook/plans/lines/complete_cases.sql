-- The closing lines that lack nothing.
-- uses: closing_lines
SELECT * FROM closing_lines WHERE COLUMNS(*) IS NOT NULL
