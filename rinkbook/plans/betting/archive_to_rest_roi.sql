-- The returns by rest over the tables built from the raw archive and the odds sheets.
-- uses: rest_roi
-- reading: team_games from game_table, team_scoring from scoring_table, book_lines from lines_table
SELECT *
FROM rest_roi
ORDER BY avg_roi DESC, team_days_off, opp_days_off
