-- Each team of a game with its side.
-- uses: current_tables
SELECT DISTINCT game_id, team_abbr, if(contains(game_id, team_abbr), 'H', 'A') AS home_away
FROM current_tables
WHERE team_abbr IS NOT NULL
