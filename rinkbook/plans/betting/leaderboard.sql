-- The teams with more than ten settled bets, ranked by moneyline return.
-- uses: scores_odds_table
SELECT team_abbr, count(*) AS bets, avg(ml_net_ret) AS roi_ml
FROM scores_odds_table
GROUP BY team_abbr
HAVING bets > 10
ORDER BY roi_ml DESC, team_abbr
