-- Returns by season, side and favourite or underdog, with every subtotal.
-- uses: scores_odds_table
SELECT season, home_away, price_side, count(*) AS bets,
    sum(win_loss_res_binary)::BIGINT AS wins, sum(puck_line_res_binary)::BIGINT AS covers,
    avg(ml_net_ret) AS roi_ml, avg(pl_net_ret) AS roi_pl
FROM (SELECT *, if(ml_odds_numeric < 2, 'FAV', 'DOG') AS price_side FROM scores_odds_table)
GROUP BY CUBE (season, home_away, price_side)
HAVING bets > 0
