-- Each goalie's unbroken runs of appearances for one team.
-- uses: real_goalies
WITH moves AS (
    SELECT *, team_abbr IS DISTINCT FROM lag(team_abbr) OVER (
        PARTITION BY player ORDER BY game_date, game_id, team_abbr) AS moved
    FROM (SELECT DISTINCT player, game_date, game_id, team_abbr FROM real_goalies)
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY player ORDER BY game_date, game_id, team_abbr))::INT AS stint_no
    FROM moves
)
SELECT player, stint_no, team_abbr, min(game_date) AS first_date, max(game_date) AS last_date,
    lead(min(game_date)) OVER (PARTITION BY player ORDER BY stint_no) AS next_start, count(*) AS appearances
FROM numbered
GROUP BY player, stint_no, team_abbr
