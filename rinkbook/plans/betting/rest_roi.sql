-- The moneyline return by own and opponent's rest.
-- uses: scores_odds_table
SELECT team_days_off, opp_days_off, count(*) AS total_games, avg(ml_net_ret) AS avg_roi
FROM scores_odds_table
GROUP BY team_days_off, opp_days_off
HAVING total_games > 10
ORDER BY avg_roi DESC, team_days_off, opp_days_off
