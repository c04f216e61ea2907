-- Each team's wins, losses and goals per season.
-- uses: team_results
SELECT season_year, team_abbr, count(*) AS games,
    count(*) FILTER (r.goals_for > r.goals_against) AS wins,
    count(*) FILTER (r.goals_for < r.goals_against AND ended = 'REG') AS losses,
    count(*) FILTER (r.goals_for < r.goals_against AND ended <> 'REG') AS extra_losses,
    count(*) FILTER (r.goals_for = r.goals_against) AS draws,
    sum(r.goals_for)::BIGINT AS goals_for,
    sum(r.goals_against)::BIGINT AS goals_against
FROM team_results r
GROUP BY season_year, team_abbr
