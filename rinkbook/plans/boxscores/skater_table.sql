-- One typed row per skater and game.
-- uses: player_cells
SELECT game_id, game_date, table_id, team_abbr, row_idx,
    max(text) FILTER (title = 'PLAYER') AS player,
    max(whole) FILTER (title = 'G') AS goals,
    max(whole) FILTER (title = 'A') AS assists,
    max(whole) FILTER (title = '+/-') AS plus_minus,
    max(whole) FILTER (title = 'PIM') AS pim,
    max(whole) FILTER (title = 'S') AS shots,
    max(minutes) FILTER (title = 'TOI') AS toi
FROM player_cells
WHERE contains(table_id, '_skaters')
GROUP BY game_id, game_date, table_id, team_abbr, row_idx
HAVING player <> 'TOTAL'
