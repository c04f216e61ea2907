-- Career totals of every goalie, beside the save percentage of all.
-- uses: real_goalies
WITH careers AS (
    SELECT player, sum(sa)::BIGINT AS sa, sum(ga)::BIGINT AS ga, count(DISTINCT game_id) AS games
    FROM real_goalies
    GROUP BY player
)
SELECT player, sa, ga, (sa - ga) / nullif(sa, 0) AS sv_pct, games,
    (sum(sa) OVER () - sum(ga) OVER ()) / nullif(sum(sa) OVER (), 0) AS agg_sv_pct
FROM careers
ORDER BY games DESC, player
