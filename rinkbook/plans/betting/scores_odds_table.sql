-- The settled bets.
-- uses: rest_days, closing_prices
WITH joined AS (
    SELECT s.*, g.opp_abbr, own.team_days_off, theirs.team_days_off AS opp_days_off,
        p.* EXCLUDE (team_abbr, game_date)
    FROM team_scoring s
    JOIN team_games g ON g.game_id = s.game_id AND g.team_abbr = s.team_abbr
    JOIN rest_days own ON own.game_id = s.game_id AND own.team_abbr = s.team_abbr
    JOIN rest_days theirs ON theirs.game_id = s.game_id AND theirs.team_abbr = g.opp_abbr
    JOIN closing_prices p ON p.team_abbr = s.team_abbr AND p.game_date = s.game_date
)
SELECT *,
    total_goals + total_goals_alwd AS goals_game_total,
    total_goals - total_goals_alwd AS puck_difference,
    (puck_difference > 0)::INT AS win_loss_res_binary,
    (puck_difference + pl_handicap > 0)::INT AS puck_line_res_binary,
    win_loss_res_binary * ml_odds_numeric - 1 AS ml_net_ret,
    puck_line_res_binary * pl_odds_numeric - 1 AS pl_net_ret
FROM joined
WHERE COLUMNS(*) IS NOT NULL
