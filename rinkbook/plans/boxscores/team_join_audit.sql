-- The number of tables before and after opponents are added, and the games without exactly two teams.
-- uses: current_tables, keyed_raw_tables
SELECT
    (SELECT count(*) FROM current_tables) AS rows_before,
    (SELECT count(*) FROM keyed_raw_tables) AS rows_after,
    (SELECT count(*) FROM current_tables) = (SELECT count(*) FROM keyed_raw_tables) AS passed,
    count(*) AS games,
    count(*) FILTER (teams < 2) AS short_games,
    count(*) FILTER (teams > 2) AS crowded_games
FROM (SELECT count(DISTINCT team_abbr) AS teams FROM current_tables GROUP BY game_id)
