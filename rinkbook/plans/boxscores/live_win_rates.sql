-- How games ended, by the home side's lead at each minute.
-- uses: matchups, goal_events, scoring_grid_rows
WITH goals AS (
    SELECT game_id, g.team_abbr,
        CASE WHEN regexp_full_match(cells[1], '[0-9]+:[0-9]+') THEN
            try_cast(split_part(cells[1], ':', 1)::DOUBLE * 60 + split_part(cells[1], ':', 2)::DOUBLE AS INT)
                + 1200 * (try_cast(g.period[2] AS BIGINT) - 1)
        END AS goal_time
    FROM goal_events g
    JOIN scoring_grid_rows USING (game_id, row_idx)
    WHERE g.period IN ('Q1', 'Q2', 'Q3')
), leads AS (
    SELECT game_id, margin, game_minute::INT AS game_minute,
        coalesce(sum(if(team_abbr = home_team, 1, -1)) FILTER (goal_time <= 60 * game_minute), 0)::INT AS home_lead
    FROM (SELECT *, unnest(range(61)) AS game_minute FROM matchups)
    LEFT JOIN goals USING (game_id)
    WHERE game_id NOT IN (SELECT game_id FROM goals WHERE goal_time IS NULL)
    GROUP BY ALL
)
SELECT game_minute, home_lead, count(*) AS games, count(*) FILTER (margin > 0) AS home_wins,
    count(*) FILTER (margin = 0) AS ties, count(*) FILTER (margin < 0) AS away_wins, home_wins / games AS home_win_rate
FROM leads
GROUP BY game_minute, home_lead
