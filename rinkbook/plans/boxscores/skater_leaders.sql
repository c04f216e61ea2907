-- Each team's top three point scorers per calendar year.
-- uses: skater_table
WITH totals AS (
    SELECT year(game_date)::INT AS game_year, team_abbr, player, count(DISTINCT game_id) AS games,
        coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists
    FROM skater_table
    GROUP BY ALL
)
SELECT *, goals + assists AS points,
    rank() OVER (PARTITION BY game_year, team_abbr ORDER BY goals + assists DESC)::INT AS place
FROM totals
QUALIFY place <= 3
