-- Each game's number of teams, and of tables before and after opponents are added.
-- uses: keyed_raw_tables
SELECT game_id, count(DISTINCT team_abbr)::INT AS teams, count(DISTINCT table_id) AS rows_before, count(*) AS rows_after
FROM keyed_raw_tables
GROUP BY game_id
