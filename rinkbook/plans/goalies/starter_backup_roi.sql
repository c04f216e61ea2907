-- Returns by the roles of both sides' goalies.
-- uses: solo_goalie_rows, goalie_roi, scores_odds_table
WITH roles AS (
    SELECT DISTINCT game_id, team_abbr, starter_backup FROM solo_goalie_rows JOIN goalie_roi USING (player, team_abbr)
)
SELECT own.starter_backup AS team_role, coalesce(theirs.starter_backup, 'NONE') AS opp_role,
    count(*) AS bets, avg(ml_net_ret) AS roi_ml, avg(pl_net_ret) AS roi_pl
FROM scores_odds_table b
JOIN roles own ON own.game_id = b.game_id AND own.team_abbr = b.team_abbr
LEFT JOIN roles theirs ON theirs.game_id = b.game_id AND theirs.team_abbr = b.opp_abbr
GROUP BY team_role, opp_role
