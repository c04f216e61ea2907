-- Sheet rows with their scores and prices as numbers.
-- uses: name_by_width
WITH numbers AS (
    SELECT file_name, row_idx, "date", rot, vh, team, try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (file_name, row_idx, "date", rot, vh, team)), '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'
    ) AS DOUBLE) AS "\0"
    FROM name_by_width
)
SELECT * REPLACE (
    if(q1 = floor(q1), try_cast(q1 AS INT), NULL) AS q1,
    if(q2 = floor(q2), try_cast(q2 AS INT), NULL) AS q2,
    if(q3 = floor(q3), try_cast(q3 AS INT), NULL) AS q3,
    if(total = floor(total), try_cast(total AS INT), NULL) AS total)
FROM numbers
