-- One typed row per spell in goal, with all the measures that a site may show.
-- uses: player_cells
SELECT game_id, game_date, table_id, team_abbr, row_idx,
    max(text) FILTER (title = 'PLAYER') AS player,
    max(text) FILTER (title = 'DEC') AS decision,
    max(whole) FILTER (title = 'RK') AS rk,
    max(whole) FILTER (title = 'GA') AS ga,
    max(whole) FILTER (title = 'SA') AS sa,
    max(whole) FILTER (title = 'SV') AS sv,
    max(number) FILTER (title = 'SV_PCT') AS sv_pct,
    max(whole) FILTER (title = 'SO') AS so,
    max(whole) FILTER (title = 'PIM') AS pim,
    max(minutes) FILTER (title = 'TOI') AS toi
FROM player_cells
WHERE contains(table_id, '_goalies')
GROUP BY game_id, game_date, table_id, team_abbr, row_idx
