-- Who played whom on which date.
-- uses: keyed_raw_tables
SELECT DISTINCT game_id, game_date, team_abbr, opp_abbr
FROM keyed_raw_tables
WHERE opp_abbr IS NOT NULL
