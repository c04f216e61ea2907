-- One row per counted goal.
-- uses: scoring_grid_rows, scoring_rejects
SELECT game_id, game_date, row_idx, period, cells[2] AS team_abbr, cells[4] AS detail
FROM scoring_grid_rows
ANTI JOIN scoring_rejects USING (game_id)
WHERE period IS NOT NULL AND opens IS NULL
  AND NOT (period = 'SHTOUT' AND contains(coalesce(cells[4], ''), 'unsuccessful'))
