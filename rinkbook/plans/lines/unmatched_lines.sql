-- Lines without a game, each with its team's nearest game without a line.
WITH stray AS (
    SELECT DISTINCT team_abbr, game_date AS line_date
    FROM book_lines
    ANTI JOIN team_scoring USING (team_abbr, game_date)
    WHERE team_abbr IS NOT NULL AND game_date IS NOT NULL
), unpriced AS (
    SELECT team_abbr, game_id, game_date FROM team_scoring ANTI JOIN book_lines USING (team_abbr, game_date)
)
SELECT team_abbr, line_date, game_id, game_date, (game_date - line_date)::INT AS gap_days
FROM stray
LEFT JOIN unpriced USING (team_abbr)
QUALIFY row_number() OVER (PARTITION BY team_abbr, line_date ORDER BY abs(gap_days), game_date, game_id) = 1
