-- The rows, values and dates of every measure in each site's goalie and skater headers.
-- uses: player_cells, goalie_table, skater_table
WITH sites AS (
    SELECT regexp_replace(split_part(boxscore_url, '/', -1), '\.html$', '') AS game_id,
        regexp_replace(regexp_replace(xpath, '^//\*\[@id="', ''), '"\]$', '') AS table_id,
        first(split_part(boxscore_url, '/boxscores/', 1) ORDER BY fetch_id DESC, game_date) AS site
    FROM raw_tables
    GROUP BY ALL
), players AS (
    SELECT 'goalies' AS kind, game_id, table_id, row_idx FROM goalie_table
    UNION ALL SELECT 'skaters', game_id, table_id, row_idx FROM skater_table
), measured AS (
    SELECT kind, site, title AS measure, game_date, if(title = 'TOI', minutes, number) AS amount
    FROM players JOIN player_cells USING (game_id, table_id, row_idx) JOIN sites USING (game_id, table_id)
    WHERE title NOT IN ('', 'PLAYER', 'DEC')
)
SELECT kind, site, measure,
    measure IN if(kind = 'goalies', ['GA', 'SA', 'SV_PCT', 'TOI'], ['G', 'A', '+/-', 'PIM', 'S', 'TOI']) AS declared,
    count(*) AS row_count, count(amount) AS value_count, sum(amount) AS value_sum,
    min(game_date) AS first_date, max(game_date) AS last_date
FROM measured
GROUP BY kind, site, measure
