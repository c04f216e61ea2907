-- Each team's goals for and against by period.
-- uses: current_tables, scoring_rejects, goal_events
WITH counted AS (
    SELECT game_id, team_abbr,
        count(*) FILTER (period = 'OT')::INT AS ot,
        count(*) FILTER (period = 'Q1')::INT AS q1,
        count(*) FILTER (period = 'Q2')::INT AS q2,
        count(*) FILTER (period = 'Q3')::INT AS q3,
        count(*) FILTER (period = 'SHTOUT') AS converted
    FROM (SELECT DISTINCT game_id, team_abbr FROM current_tables WHERE team_abbr IS NOT NULL)
    ANTI JOIN scoring_rejects USING (game_id)
    LEFT JOIN goal_events USING (game_id, team_abbr)
    GROUP BY game_id, team_abbr
), decided AS (
    SELECT *, (converted > sum(converted) OVER (PARTITION BY game_id) - converted)::INT AS shtout FROM counted
), totalled AS (
    SELECT *, q1 + q2 + q3 + ot + shtout AS total_goals FROM decided
)
SELECT game_id, game_date, team_abbr, ot, q1, q2, q3, shtout, total_goals,
    (sum(ot) OVER game - ot)::INT AS ot_alwd,
    (sum(q1) OVER game - q1)::INT AS q1_alwd,
    (sum(q2) OVER game - q2)::INT AS q2_alwd,
    (sum(q3) OVER game - q3)::INT AS q3_alwd,
    (sum(shtout) OVER game - shtout)::INT AS shtout_alwd,
    (sum(total_goals) OVER game - total_goals)::INT AS total_goals_alwd,
    if(contains(game_id, team_abbr), 'H', 'A') AS home_away,
    if(max(shtout) OVER game = 1, 'Y', 'N') AS shootout_flag
FROM totalled
JOIN (SELECT game_id, game_date FROM current_tables WHERE table_id = 'scoring') USING (game_id)
WINDOW game AS (PARTITION BY game_id)
