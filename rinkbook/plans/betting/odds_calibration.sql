-- Implied probabilities beside actual win rates. A band is the number of twentieths that a price reaches.
-- uses: scores_odds_table
WITH fractions AS (
    SELECT *, if(ml_odds_amer < 0, -ml_odds_amer, 100) AS stake, abs(ml_odds_amer) + 100 AS payout
    FROM scores_odds_table
)
SELECT len(list_filter(range(1, 20), lambda step: step * payout <= 20 * stake))::INT AS band,
    count(*) AS bets, avg(stake / payout) AS avg_implied, avg(win_loss_res_binary) AS win_rate,
    avg(ml_net_ret) AS roi_ml
FROM fractions
GROUP BY band
