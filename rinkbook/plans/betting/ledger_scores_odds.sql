-- The ledger settles the same bets as the tables that it was written from.
-- uses: scores_odds_table
SELECT * FROM scores_odds_table
