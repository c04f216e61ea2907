-- Every row of the game table with both sides' rest.
-- uses: rest_days
SELECT g.*, own.team_days_off, theirs.team_days_off AS opp_days_off
FROM team_games g
LEFT JOIN rest_days own ON own.game_id = g.game_id AND own.team_abbr = g.team_abbr
LEFT JOIN rest_days theirs ON theirs.game_id = g.game_id AND theirs.team_abbr = g.opp_abbr
