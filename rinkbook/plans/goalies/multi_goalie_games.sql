-- The games in which a team has more than one goalie row.
-- uses: real_goalies
SELECT game_id, team_abbr, count(*) AS goalie_cnt
FROM real_goalies
GROUP BY game_id, team_abbr
HAVING goalie_cnt > 1
