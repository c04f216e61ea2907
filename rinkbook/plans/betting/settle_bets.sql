-- Every scoring row, settled as far as its score and prices allow.
-- uses: join_lines
SELECT *,
    total_goals + total_goals_alwd AS goals_game_total,
    total_goals - total_goals_alwd AS puck_difference,
    (puck_difference > 0)::INT AS win_loss_res_binary,
    (puck_difference + pl_handicap > 0)::INT AS puck_line_res_binary,
    win_loss_res_binary * ml_odds_numeric - 1 AS ml_net_ret,
    puck_line_res_binary * pl_odds_numeric - 1 AS pl_net_ret
FROM join_lines
