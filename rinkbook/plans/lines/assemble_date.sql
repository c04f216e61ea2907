-- Each file's distinct months and days, with year and date.
-- uses: split_mmdd, infer_year, odds_row_dates
SELECT DISTINCT file_name, "month", "day", "year", game_date
FROM split_mmdd
JOIN infer_year USING (file_name, "month")
JOIN odds_row_dates USING (file_name, row_idx)
