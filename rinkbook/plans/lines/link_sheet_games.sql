-- Each sheet row with the game that it fits, or that the other row of its pair fits.
-- uses: name_by_width, odds_row_dates, game_table
WITH numbered AS (
    SELECT file_name, row_idx, team, game_date,
        if(regexp_full_match(rot, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'), rot, NULL)::DOUBLE AS turn
    FROM name_by_width JOIN odds_row_dates USING (file_name, row_idx)
), paired AS (
    SELECT *, CASE
        WHEN abs(turn) % 2 = 1 AND lead(turn) OVER sheet = turn + 1 THEN lead(row_idx) OVER sheet
        WHEN abs(lag(turn) OVER sheet) % 2 = 1 AND lag(turn) OVER sheet + 1 = turn THEN lag(row_idx) OVER sheet
    END AS partner_idx
    FROM numbered
    WINDOW sheet AS (PARTITION BY file_name ORDER BY row_idx)
), matches AS (
    SELECT file_name, row_idx, count(DISTINCT (game_id, team_abbr)) AS fits,
        min(game_id) AS game_id, min(team_abbr) AS team_abbr
    FROM numbered JOIN team_aliases USING (team) JOIN game_table USING (team_abbr, game_date)
    GROUP BY file_name, row_idx
), opponents AS (
    SELECT file_name, row_idx AS partner_idx, game_id, min(opp_abbr) AS team_abbr
    FROM matches JOIN game_table USING (game_id, team_abbr)
    WHERE fits = 1
    GROUP BY file_name, row_idx, game_id
    HAVING count(DISTINCT opp_abbr) = 1
)
SELECT file_name, row_idx, team, partner_idx,
    CASE WHEN fits = 1 THEN 'direct' WHEN opponents.game_id IS NOT NULL THEN 'partner'
        WHEN fits > 1 THEN 'ambiguous' ELSE 'unlinked' END AS status,
    if(fits = 1, matches.game_id, opponents.game_id) AS game_id,
    if(fits = 1, matches.team_abbr, opponents.team_abbr) AS team_abbr
FROM paired LEFT JOIN matches USING (file_name, row_idx) LEFT JOIN opponents USING (file_name, partner_idx)
