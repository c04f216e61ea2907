-- The full date of every sheet row.
-- uses: split_mmdd, infer_year, season_years
SELECT file_name, row_idx, season,
    try_cast(printf('%04d-%02d-%02d', "year", "month", "day") AS DATE) AS game_date
FROM split_mmdd
JOIN season_years USING (file_name)
LEFT JOIN infer_year USING (file_name, "month")
