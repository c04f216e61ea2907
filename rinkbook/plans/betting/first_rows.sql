-- The first six rows of the game table.
SELECT * FROM team_games ORDER BY game_date, game_id, team_abbr, opp_abbr LIMIT 6
