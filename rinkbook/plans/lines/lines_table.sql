-- Sheet rows as dated, team-coded, typed betting lines.
-- uses: sheet_lines
SELECT * EXCLUDE (file_name, row_idx) FROM sheet_lines
