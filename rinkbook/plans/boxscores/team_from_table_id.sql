-- Each distinct table id with its team code.
-- uses: current_tables
SELECT DISTINCT table_id, team_abbr FROM current_tables
