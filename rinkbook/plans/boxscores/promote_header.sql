-- The goalie grids' rows with named text columns.
-- uses: current_tables
WITH body AS (
    SELECT game_id, table_id, list_transform(grid[2], lambda title: replace(upper(title), '%', '_PCT')) AS header,
        (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM current_tables
    WHERE contains(table_id, '_goalies')
)
SELECT game_id, table_id, row_idx,
    cells[list_position(header, 'PLAYER')] AS player,
    cells[list_position(header, 'DEC')] AS decision,
    cells[list_position(header, 'GA')] AS ga,
    cells[list_position(header, 'SA')] AS sa,
    cells[list_position(header, 'SV_PCT')] AS sv_pct,
    cells[list_position(header, 'TOI')] AS toi
FROM body
WHERE row_idx > 1
