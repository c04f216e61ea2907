-- Goals per game, team and period in which the team scored.
-- uses: goal_events
SELECT game_id, game_date, team_abbr, period, count(*) AS goals FROM goal_events GROUP BY ALL
