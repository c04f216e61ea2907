-- Each game as either of its teams saw it.
-- uses: game_results
SELECT game_id, game_date, season_year, ended,
    unnest([home_team, away_team]) AS team_abbr,
    unnest([home_goals, away_goals]) AS goals_for,
    unnest([away_goals, home_goals]) AS goals_against
FROM game_results
