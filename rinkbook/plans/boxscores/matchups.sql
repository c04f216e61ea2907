-- The scored games with exactly one home and one away side.
-- uses: scoring_table
SELECT game_id, home.team_abbr AS home_team, away.team_abbr AS away_team, home.total_goals - away.total_goals AS margin
FROM scoring_table home
JOIN scoring_table away USING (game_id)
WHERE home.home_away = 'H' AND away.home_away = 'A'
  AND game_id IN (SELECT game_id FROM scoring_table GROUP BY game_id HAVING count(*) = 2)
