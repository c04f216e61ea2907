-- Each goalie's rest and career save percentage before every game.
-- uses: real_goalies
WITH history AS (
    SELECT DISTINCT player, game_id, team_abbr, game_date,
        (game_date - max(game_date) OVER earlier)::INT AS days_rest,
        coalesce(sum(sa) FILTER (ga IS NOT NULL) OVER earlier, 0)::BIGINT AS prior_sa,
        coalesce(sum(ga) FILTER (sa IS NOT NULL) OVER earlier, 0)::BIGINT AS prior_ga
    FROM (SELECT DISTINCT * FROM real_goalies)
    WINDOW earlier AS (
        PARTITION BY player ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, (prior_sa - prior_ga) / nullif(prior_sa, 0) AS prior_sv_pct
FROM history
