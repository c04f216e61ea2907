-- Each sheet row's team with its code.
-- uses: name_by_width
SELECT team, file_name, row_idx, team_abbr FROM name_by_width LEFT JOIN team_aliases USING (team)
