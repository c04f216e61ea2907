-- What is wrong with each odds sheet.
-- uses: odds_row_dates
WITH checked AS (
    SELECT file_name, n_cols, game_date,
        EXISTS (FROM team_aliases a WHERE a.team = r.cells[4] AND a.team_abbr IS NOT NULL) AS known,
        lag(game_date IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY row_idx) - game_date AS step_back
    FROM (SELECT DISTINCT * FROM odds_rows) r
    JOIN odds_row_dates USING (file_name, row_idx)
)
SELECT file_name, count(*) AS row_count,
    count(*) FILTER (n_cols <> 14 AND n_cols < 16) AS wrong_width,
    count(*) FILTER (game_date IS NULL) AS undated,
    count(*) FILTER (NOT known) AS unknown_teams,
    min(game_date) AS first_date, max(game_date) AS last_date,
    coalesce(max(step_back) FILTER (step_back > 0), 0)::INT AS max_step_back
FROM checked
GROUP BY file_name
