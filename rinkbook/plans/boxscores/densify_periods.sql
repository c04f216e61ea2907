-- Goals per game, team and period, goalless periods included.
-- uses: period_grid, period_goal_counts
SELECT * REPLACE (coalesce(goals, 0) AS goals)
FROM period_grid
FULL JOIN period_goal_counts USING (game_id, game_date, team_abbr, period)
