-- The days since each team's previous game.
SELECT *, (game_date - lag(game_date) OVER (PARTITION BY team_abbr ORDER BY game_date, game_id))::INT AS team_days_off
FROM (SELECT DISTINCT team_abbr, game_id, game_date FROM team_scoring)
QUALIFY team_days_off IS NOT NULL
