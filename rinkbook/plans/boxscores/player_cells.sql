-- Every cell below the header of a goalie or skater grid, under its header, as text, number and minutes.
-- uses: current_tables
WITH body AS (
    SELECT game_id, game_date, table_id, team_abbr,
        list_transform(grid[2], lambda title: replace(upper(title), '%', '_PCT')) AS header,
        (generate_subscripts(grid, 1) - 1)::INT AS row_idx, unnest(grid) AS cells
    FROM current_tables
    WHERE contains(table_id, '_goalies') OR contains(table_id, '_skaters')
), titled AS (
    SELECT *, unnest(list_append(list_distinct(header), 'PLAYER')) AS title FROM body WHERE row_idx > 1
), texts AS (
    SELECT * EXCLUDE (header, cells), nullif(cells[list_position(header, title)], '') AS text FROM titled
), numbers AS (
    SELECT *, if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'), text, NULL)::DOUBLE AS number
    FROM texts
)
SELECT *,
    if(number = floor(number), try_cast(number AS INT), NULL) AS whole,
    if(regexp_full_match(text, '[0-9]+:[0-9]+'),
        try_cast(split_part(text, ':', 1) AS DOUBLE) + try_cast(split_part(text, ':', 2) AS DOUBLE) / 60,
        NULL) AS minutes
FROM numbers
