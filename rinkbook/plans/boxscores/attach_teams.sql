-- The ids of the current tables with team and opponent.
-- uses: keyed_raw_tables
SELECT game_id, table_id, team_abbr, opp_abbr FROM keyed_raw_tables
