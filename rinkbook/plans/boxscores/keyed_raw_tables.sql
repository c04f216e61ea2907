-- Every current table with its game, team and opponent.
-- uses: current_tables, opponent_pairs
SELECT game_date, game_id, table_id, grid, team_abbr, opp_abbr
FROM current_tables
LEFT JOIN opponent_pairs USING (game_id, team_abbr)
