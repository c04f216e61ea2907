-- Rows, games and goals per day of the published tables, which must be the same in both stores.
-- uses: game_table, scoring_table, goalie_table
WITH published AS (
    SELECT 'games' AS table_name, game_date, game_id, 0 AS goals FROM game_table
    UNION ALL SELECT 'scoring', game_date, game_id, total_goals FROM scoring_table
    UNION ALL SELECT 'goalies', game_date, game_id, ga FROM goalie_table
)
SELECT table_name, unnest(['csv', 'typed']) AS store, game_date,
    count(*) AS row_count, count(DISTINCT game_id) AS games, coalesce(sum(goals), 0)::BIGINT AS goals
FROM published
GROUP BY table_name, game_date
