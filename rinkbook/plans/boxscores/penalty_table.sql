-- One typed row per penalty, with its period.
-- uses: current_tables
WITH grid_rows AS (
    SELECT game_id, game_date, (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM current_tables
    WHERE table_id = 'penalty'
), marked AS (
    SELECT *,
        if(ends_with(cells[2], 'Period') OR cells[2] = 'Shootout', cells[2], NULL) AS banner,
        if(regexp_full_match(cells[1], '[0-9]+:[0-9]+'), string_split(cells[1], ':'), NULL)::DOUBLE[] AS clock
    FROM grid_rows
)
SELECT game_id, game_date, row_idx,
    last_value(banner IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY row_idx) AS period_name,
    try_cast(clock[1] * 60 + clock[2] AS INT) AS clock_seconds,
    nullif(cells[2], '') AS team_abbr,
    nullif(cells[3], '') AS player,
    nullif(cells[4], '') AS offence,
    try_cast(regexp_extract(cells[5], '^([0-9]+) min$', 1) AS INT) AS penalty_minutes
FROM marked
QUALIFY banner IS NULL AND period_name IS NOT NULL
