-- The current tables with the part of the split archive that each belongs to.
-- uses: current_tables, derive_ids
SELECT if(table_id IN ('scoring', 'penalty'), 'shared', 'team') AS scope,
    CASE WHEN scope = 'shared' THEN table_id
         WHEN contains(table_id, '_goalies') THEN 'goalies'
         WHEN contains(table_id, '_skaters') THEN 'skaters'
         WHEN contains(table_id, '_adv') THEN 'adv'
         ELSE 'other' END AS kind,
    game_id, table_id, team_abbr, fetch_id, game_date, grid, error
FROM current_tables
JOIN (SELECT game_id, table_id, max(fetch_id) AS fetch_id FROM derive_ids GROUP BY ALL) USING (game_id, table_id)
