-- Each team's goals in a game, with a column per period.
-- uses: scoring_table
SELECT game_id, game_date, team_abbr, q1, q2, q3, ot, shtout, total_goals FROM scoring_table
