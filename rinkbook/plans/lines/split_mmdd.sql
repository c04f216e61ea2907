-- The month and day in each sheet row's first cell.
WITH digits AS (
    SELECT DISTINCT file_name, row_idx, regexp_extract(cells[1], '^ *([0-9]{1,2})([0-9]{2})(\.0)? *$', ['m', 'd']) AS parts
    FROM odds_rows
)
SELECT file_name, row_idx, try_cast(parts.m AS INT) AS "month", try_cast(parts.d AS INT) AS "day"
FROM digits
