-- Each team of a game with each of its other teams.
-- uses: current_tables
WITH teams AS (SELECT DISTINCT game_id, team_abbr FROM current_tables)
SELECT own.game_id, own.team_abbr, other.team_abbr AS opp_abbr
FROM teams own
JOIN teams other ON own.game_id = other.game_id AND own.team_abbr <> other.team_abbr
