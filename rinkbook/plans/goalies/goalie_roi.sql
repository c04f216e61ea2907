-- Returns, save percentage and role of each goalie over the games played alone in 2021.
-- uses: solo_goalie_rows, scores_odds_table
WITH records AS (
    SELECT player, team_abbr, sum(g.sa)::BIGINT AS sa, sum(g.ga)::BIGINT AS ga,
        (sum(g.sa) - sum(g.ga)) / nullif(sum(g.sa), 0) AS sv_pct, count(DISTINCT game_id) AS games,
        avg(ml_net_ret) AS roi_ml, avg(pl_net_ret) AS roi_pl
    FROM solo_goalie_rows g
    JOIN scores_odds_table USING (game_id, team_abbr)
    GROUP BY player, team_abbr
)
SELECT *, max(games) OVER (PARTITION BY team_abbr) AS team_goalie_max_st,
    if(games = team_goalie_max_st, 'START', 'BACK') AS starter_backup
FROM records
