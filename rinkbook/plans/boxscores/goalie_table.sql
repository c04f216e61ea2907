-- One typed row per spell in goal.
-- uses: player_cells
SELECT game_id, game_date, table_id, team_abbr, row_idx,
    max(text) FILTER (title = 'PLAYER') AS player,
    max(text) FILTER (title = 'DEC') AS decision,
    max(whole) FILTER (title = 'GA') AS ga,
    max(whole) FILTER (title = 'SA') AS sa,
    max(number) FILTER (title = 'SV_PCT') AS sv_pct,
    max(minutes) FILTER (title = 'TOI') AS toi
FROM player_cells
WHERE contains(table_id, '_goalies')
GROUP BY game_id, game_date, table_id, team_abbr, row_idx
