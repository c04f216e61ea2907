-- The return per season of all moneyline bets for which both a score and a line exist.
-- uses: stream_settle_moneyline
SELECT year(game_date + INTERVAL 5 MONTHS)::INT AS season_year,
    count(*) AS bets, sum(won)::BIGINT AS wins, avg(ml_net_ret) AS roi_ml
FROM stream_settle_moneyline
GROUP BY season_year
