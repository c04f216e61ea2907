-- Each goalie row of a game played alone, with each of the team's settled bets.
-- uses: solo_goalie_games, scores_odds_table
SELECT g.*, ml_odds_numeric, ml_net_ret, pl_net_ret
FROM goalie_games g
SEMI JOIN solo_goalie_games USING (game_id, team_abbr, player)
JOIN scores_odds_table USING (game_id, team_abbr)
WHERE year(g.game_date) = 2021
