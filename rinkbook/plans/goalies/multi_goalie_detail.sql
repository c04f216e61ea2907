-- All goalie rows of the games in which a team changed goalies.
-- uses: multi_goalie_games
SELECT *
FROM multi_goalie_games
JOIN goalie_games USING (game_id, team_abbr)
