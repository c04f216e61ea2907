-- The latest version of each game's tables, with the team that each belongs to.
-- uses: derive_ids
SELECT game_id, game_date, table_id,
    CASE WHEN table_id NOT IN ('scoring', 'penalty') THEN regexp_replace(
        regexp_replace(table_id, '_(skaters|goalies|adv_?)', '', 'g'), '(ALL|CL)(5v5|All|PP|SH|EV)', '', 'g')
    END AS team_abbr,
    grid, error
FROM derive_ids
QUALIFY row_number() OVER (PARTITION BY game_id, table_id ORDER BY fetch_id DESC, game_date) = 1
