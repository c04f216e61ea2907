-- All bets settled afresh from the merged tables.
-- uses: scores_odds_table
-- reading: team_games from merged_games, team_scoring from upsert_scoring, book_lines from upsert_lines
SELECT * EXCLUDE (outcome)
FROM scores_odds_table
