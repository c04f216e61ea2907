-- Lines without a game, for which exactly one date a day or a year away has an unpriced game with their score.
WITH stray AS (
    SELECT * FROM book_lines ANTI JOIN team_scoring USING (team_abbr, game_date)
), unpriced AS (
    SELECT *, total_goals AS total FROM team_scoring ANTI JOIN book_lines USING (team_abbr, game_date)
)
SELECT team_abbr, l.game_date AS line_date, min(g.game_date) AS game_date,
    (min(g.game_date) - l.game_date)::INT AS gap_days
FROM stray l
JOIN unpriced g USING (team_abbr, q1, q2, q3, total)
WHERE abs(g.game_date - l.game_date) = 1
   OR g.game_date IN (l.game_date - INTERVAL 1 YEAR, l.game_date + INTERVAL 1 YEAR)
GROUP BY team_abbr, l.game_date
HAVING count(DISTINCT g.game_date) = 1
