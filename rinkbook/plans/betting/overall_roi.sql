-- The return of backing every team in every game.
-- uses: scores_odds_table
SELECT count(*) AS bets, avg(ml_net_ret) AS roi_ml, avg(pl_net_ret) AS roi_pl
FROM scores_odds_table
