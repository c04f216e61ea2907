-- Each team's last ten results and last week's load before every game.
-- uses: team_results
SELECT game_id, team_abbr, game_date,
    (count(*) OVER recent)::INT AS recent_games,
    (count(*) FILTER (goals_for > goals_against) OVER recent)::INT AS recent_wins,
    avg(goals_for::BIGINT - goals_against) OVER recent AS avg_margin,
    (count(*) OVER last_week)::INT AS games_last_week
FROM team_results
WINDOW
    recent AS (PARTITION BY team_abbr ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
    last_week AS (
        PARTITION BY team_abbr ORDER BY game_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
