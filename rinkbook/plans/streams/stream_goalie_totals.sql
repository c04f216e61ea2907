-- Career totals and latest team of every goalie.
-- uses: real_goalies
SELECT player, count(*) AS appearances, sum(g.sa)::BIGINT AS sa, sum(g.ga)::BIGINT AS ga,
    (sum(g.sa) - sum(g.ga)) / nullif(sum(g.sa), 0) AS sv_pct,
    max(game_date) AS last_date, last(team_abbr ORDER BY game_date, team_abbr) AS last_team
FROM real_goalies g
GROUP BY player
