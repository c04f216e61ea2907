-- Each sheet row with the date of the nearest dated row at or above it.
-- uses: odds_row_dates
SELECT own.file_name, own.row_idx, above.game_date, above.row_idx AS dated_by
FROM odds_row_dates AS own
ASOF LEFT JOIN (SELECT * FROM odds_row_dates WHERE game_date IS NOT NULL) AS above
    ON own.file_name = above.file_name AND own.row_idx >= above.row_idx
