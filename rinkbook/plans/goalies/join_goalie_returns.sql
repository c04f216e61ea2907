-- Games played alone, with the price and returns of each of the team's settled bets.
-- uses: solo_goalie_games, scores_odds_table
SELECT g.*, ml_odds_numeric, ml_net_ret, pl_net_ret
FROM solo_goalie_games g
JOIN scores_odds_table USING (game_id, team_abbr)
