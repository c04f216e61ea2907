-- One clean row per game.
WITH sides AS (
    SELECT *
    FROM (
        SELECT DISTINCT game_id, game_date, team_abbr, home_away, total_goals, ot, shtout
        FROM team_scoring
        WHERE total_goals IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT game_id, game_date, (year(game_date) + (month(game_date) >= 8)::INT)::INT AS season_year,
    h.team_abbr AS home_team, a.team_abbr AS away_team, h.total_goals AS home_goals, a.total_goals AS away_goals,
    CASE WHEN h.shtout > 0 OR a.shtout > 0 THEN 'SO' WHEN h.ot > 0 OR a.ot > 0 THEN 'OT' ELSE 'REG' END AS ended
FROM sides h
JOIN sides a USING (game_id, game_date)
WHERE h.home_away = 'H' AND a.home_away = 'A' AND h.team_abbr <> a.team_abbr
