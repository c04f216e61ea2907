-- The daily bankroll and its peak for each rest strategy.
-- uses: scores_odds_table
WITH days AS (
    SELECT ['less_rest', 'same_rest', 'more_rest'][sign(team_days_off - opp_days_off) + 2] AS strategy,
        game_date, count(*) AS bets, sum(ml_net_ret) AS profit
    FROM scores_odds_table
    GROUP BY ALL
), running AS (
    SELECT strategy, game_date, bets, (sum(bets) OVER so_far)::BIGINT AS total_bets,
        1000 + sum(profit) OVER so_far AS bankroll
    FROM days
    WINDOW so_far AS (PARTITION BY strategy ORDER BY game_date)
)
SELECT *, greatest(1000, max(bankroll) OVER (PARTITION BY strategy ORDER BY game_date)) AS peak
FROM running
