-- One row per number in the advanced grids.
-- uses: current_tables
WITH body AS (
    SELECT game_id, game_date, table_id, team_abbr, grid[1] AS header,
        (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM current_tables
    WHERE contains(table_id, '_adv')
), places AS (
    SELECT *, unnest(range(1, len(header)))::INT AS col_idx FROM body WHERE row_idx > 0
)
SELECT game_id, game_date, table_id, team_abbr,
    nullif(regexp_extract(table_id, '(ALL|CL)(5v5|All|PP|SH|EV)'), '') AS situation,
    row_idx, col_idx, cells[1] AS player,
    replace(upper(header[col_idx + 1]), '%', '_PCT') AS stat,
    try_cast(cells[col_idx + 1] AS DOUBLE) AS stat_value
FROM places
WHERE regexp_full_match(cells[col_idx + 1], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
