-- The first six goalie rows.
SELECT *
FROM goalie_games
ORDER BY game_date, game_id, team_abbr, player, decision, ga, sa, toi
LIMIT 6
