-- Every scoring row with its opponent.
SELECT game_id, team_abbr, s.* EXCLUDE (game_id, team_abbr), opp_abbr
FROM team_scoring s
LEFT JOIN team_games USING (game_id, team_abbr)
