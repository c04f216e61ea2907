-- The year of each month of each file.
-- uses: split_mmdd, season_years
WITH months AS (
    SELECT file_name, "month", row_number() OVER (PARTITION BY file_name ORDER BY min(row_idx)) AS turn
    FROM split_mmdd
    WHERE "month" IS NOT NULL
    GROUP BY file_name, "month"
)
SELECT file_name, "month",
    if(bool_or("month" = 1 AND turn > 1) OVER (PARTITION BY file_name ORDER BY turn), end_year, start_year) AS "year"
FROM months
JOIN season_years USING (file_name)
