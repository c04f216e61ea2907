-- The sorted team codes of each game.
-- uses: current_tables
SELECT game_id, list_sort(list_distinct(list(team_abbr))) AS teams
FROM current_tables
GROUP BY game_id
