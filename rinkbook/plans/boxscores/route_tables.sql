-- Every archive row with the scope of its table.
-- uses: derive_ids
SELECT if(table_id IN ('scoring', 'penalty'), 'shared', 'team') AS scope, fetch_id, game_id, table_id, grid
FROM derive_ids
