-- The goalie rows of 2021 from games in which the team used one goalie only.
-- uses: real_goalies
SELECT *
FROM real_goalies
WHERE year(game_date) = 2021
QUALIFY count(DISTINCT player) OVER (PARTITION BY game_id, team_abbr) = 1
