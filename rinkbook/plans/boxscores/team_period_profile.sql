-- Each team's goals for and against per season and period.
-- uses: scoring_table
WITH periods AS (
    SELECT year(game_date + INTERVAL 5 MONTHS)::INT AS season_year, team_abbr,
        unnest(['Q1', 'Q2', 'Q3', 'OT', 'SHTOUT']) AS period,
        unnest([q1, q2, q3, ot, shtout]) AS scored,
        unnest([q1_alwd, q2_alwd, q3_alwd, ot_alwd, shtout_alwd]) AS conceded
    FROM scoring_table
)
SELECT season_year, team_abbr, period, count(*) AS games,
    sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    count(*) FILTER (scored > conceded) AS periods_won, count(*) FILTER (scored < conceded) AS periods_lost
FROM periods
GROUP BY season_year, team_abbr, period
