-- The rows of the current scoring grids, with the period that each opens and the one that it lies in.
-- uses: current_tables
WITH grid_rows AS (
    SELECT game_id, game_date, (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM current_tables
    WHERE table_id = 'scoring'
), marked AS (
    SELECT *, CASE
        WHEN cells[2] = '1st Period' THEN 'Q1'
        WHEN cells[2] = '2nd Period' THEN 'Q2'
        WHEN cells[2] = '3rd Period' THEN 'Q3'
        WHEN regexp_full_match(cells[2], '(1st|2nd|3rd|4th|5th) OT Period') THEN 'OT'
        WHEN cells[2] = 'Shootout' THEN 'SHTOUT'
    END AS opens
    FROM grid_rows
)
SELECT *, last_value(opens IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY row_idx) AS period
FROM marked
