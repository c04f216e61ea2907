-- How often each team concedes while one of its penalties is running.
-- uses: penalty_table, scoring_rejects, goal_events, scoring_grid_rows
WITH served AS (
    SELECT game_id, team_abbr, penalty_minutes::BIGINT * 60 AS seconds,
        clock_seconds + 1200 * (period_name[1]::BIGINT - 1) AS start_time
    FROM penalty_table
    ANTI JOIN scoring_rejects USING (game_id)
    WHERE period_name IN ('1st Period', '2nd Period', '3rd Period')
      AND team_abbr IS NOT NULL AND clock_seconds IS NOT NULL AND penalty_minutes IS NOT NULL
), goals AS (
    SELECT game_id, g.team_abbr,
        try_cast(split_part(cells[1], ':', 1) AS DOUBLE) * 60 + try_cast(split_part(cells[1], ':', 2) AS DOUBLE)
            + 1200 * (try_cast(g.period[2] AS INT) - 1) AS goal_time
    FROM goal_events g
    JOIN scoring_grid_rows USING (game_id, row_idx)
    WHERE g.period IN ('Q1', 'Q2', 'Q3') AND regexp_full_match(cells[1], '[0-9]+:[0-9]+')
), judged AS (
    SELECT team_abbr, EXISTS (
        FROM goals g
        WHERE g.game_id = p.game_id AND g.team_abbr <> p.team_abbr
          AND g.goal_time > p.start_time AND g.goal_time <= p.start_time + p.seconds
    ) AS conceded
    FROM served p
)
SELECT team_abbr, count(*) AS penalties, count(*) FILTER (conceded) AS punished, avg(conceded::INT) AS punished_rate
FROM judged
GROUP BY team_abbr
