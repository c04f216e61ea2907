-- The stored game table after newly structured games are merged in.
-- uses: game_table
SELECT * FROM team_games ANTI JOIN game_table USING (game_id)
UNION ALL
SELECT * FROM game_table
