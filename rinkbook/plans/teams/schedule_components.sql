-- The circuit of each team, from every team that a chain of games leads to.
WITH RECURSIVE links AS (
    SELECT team_abbr, opp_abbr FROM team_games UNION SELECT opp_abbr, team_abbr FROM team_games
), reach AS (
    SELECT team_abbr, team_abbr AS reached FROM links
    UNION
    SELECT reach.team_abbr, links.opp_abbr FROM reach JOIN links ON links.team_abbr = reach.reached
)
SELECT team_abbr, min(reached) AS circuit, count(*) AS circuit_teams
FROM reach
GROUP BY team_abbr
