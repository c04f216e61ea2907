-- How often games went over, under or exactly to the closing total.
-- uses: scores_odds_table
SELECT season, tot_handicap, count(*) AS games,
    count(*) FILTER (goals_game_total > tot_handicap) AS overs,
    count(*) FILTER (goals_game_total < tot_handicap) AS unders,
    count(*) FILTER (goals_game_total = tot_handicap) AS pushes,
    avg(goals_game_total) AS avg_goals
FROM (SELECT DISTINCT game_id, season, tot_handicap, goals_game_total FROM scores_odds_table WHERE home_away = 'H')
GROUP BY season, tot_handicap
