-- Every row of the current penalty grids, with the last banner at or above it.
-- uses: current_tables
WITH places AS (
    SELECT game_id, grid, generate_subscripts(grid, 1) AS place FROM current_tables WHERE table_id = 'penalty'
)
SELECT game_id, (place - 1)::INT AS row_idx, grid[place] AS cells,
    list_filter(grid[:place], lambda above: above[2] LIKE '%Period' OR above[2] = 'Shootout')[-1][2] AS period_name
FROM places
