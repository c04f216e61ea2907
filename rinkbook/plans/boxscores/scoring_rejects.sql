-- The games that can't be scored, with the first reason that applies.
-- uses: current_tables, scoring_grid_rows
WITH games AS (
    SELECT game_id, CASE
        WHEN NOT bool_or(table_id = 'scoring') THEN 'no_table'
        WHEN bool_or(table_id = 'scoring' AND coalesce(len(grid), 0) = 0) THEN 'empty_grid'
        WHEN count(team_abbr) = 0 THEN 'no_teams'
    END AS fault
    FROM current_tables
    GROUP BY game_id
), strangers AS (
    SELECT r.game_id, r.row_idx, r.cells[2] AS found_text
    FROM scoring_grid_rows r
    ANTI JOIN current_tables t ON t.game_id = r.game_id AND t.team_abbr = r.cells[2]
    WHERE r.period IS NOT NULL AND r.opens IS NULL
    QUALIFY row_number() OVER (PARTITION BY r.game_id ORDER BY r.row_idx) = 1
)
SELECT game_id, fault AS reason, NULL::INT AS row_idx, NULL::VARCHAR AS found_text FROM games WHERE fault IS NOT NULL
UNION ALL
SELECT game_id, 'unknown_name', row_idx, found_text FROM games JOIN strangers USING (game_id) WHERE fault IS NULL
