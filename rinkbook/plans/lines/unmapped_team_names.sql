-- The spellings that the alias list lacks.
SELECT team, count(*) AS row_count, count(DISTINCT file_name) AS file_count, min(file_name) AS first_file
FROM (SELECT DISTINCT file_name, row_idx, cells[4] AS team FROM odds_rows)
ANTI JOIN (SELECT team FROM team_aliases WHERE team_abbr IS NOT NULL) USING (team)
WHERE team IS NOT NULL
GROUP BY team
