-- The stored scoring table after newly structured games are merged in.
-- uses: scoring_table
SELECT *, 'kept' AS outcome FROM team_scoring ANTI JOIN scoring_table USING (game_id)
UNION ALL
SELECT *, if(game_id IN (SELECT game_id FROM team_scoring), 'replaced', 'added') FROM scoring_table
