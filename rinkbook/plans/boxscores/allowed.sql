-- Each team's goals by period and in all, beside those of the other side.
-- uses: scoring_table
SELECT game_id, game_date, team_abbr, q1, q2, q3, ot, shtout, total_goals,
    q1_alwd, q2_alwd, q3_alwd, ot_alwd, shtout_alwd, total_goals_alwd
FROM scoring_table
