-- The distinct rows of the sheets of a known width, with named text columns.
WITH widened AS (
    SELECT DISTINCT file_name, row_idx,
        if(n_cols = 14, list_resize(cells, 10) || [NULL, NULL] || cells[11:], cells) AS c
    FROM odds_rows
    WHERE n_cols = 14 OR n_cols >= 16
)
SELECT file_name, row_idx, c[1] AS "date", c[2] AS rot, c[3] AS vh, c[4] AS team,
    c[5] AS q1, c[6] AS q2, c[7] AS q3, c[8] AS total, c[9] AS open_ml, c[10] AS close_ml,
    c[11] AS puck_line, c[12] AS puck_line_odds, c[13] AS open_total, c[14] AS open_total_odds,
    c[15] AS close_total, c[16] AS close_total_odds
FROM widened
