-- Why scoring rows don't become settled bets.
-- uses: rest_days, closing_prices
WITH complete_prices AS (
    SELECT * FROM closing_prices WHERE COLUMNS(*) IS NOT NULL
), judged AS (
    SELECT year(game_date)::INT AS game_year, CASE
        WHEN list_count([
            ot, q1, q2, q3, shtout, total_goals, ot_alwd, q1_alwd, q2_alwd, q3_alwd, shtout_alwd, total_goals_alwd
        ]) < 12 OR home_away IS NULL OR shootout_flag IS NULL THEN 'incomplete_score'
        WHEN NOT EXISTS (FROM team_games g WHERE g.game_id = s.game_id AND g.team_abbr = s.team_abbr)
            THEN 'no_opponent'
        WHEN NOT EXISTS (FROM rest_days r WHERE r.game_id = s.game_id AND r.team_abbr = s.team_abbr)
            THEN 'no_team_rest'
        WHEN NOT EXISTS (
            FROM team_games g JOIN rest_days r ON r.game_id = g.game_id AND r.team_abbr = g.opp_abbr
            WHERE g.game_id = s.game_id AND g.team_abbr = s.team_abbr
        ) THEN 'no_opp_rest'
        WHEN NOT EXISTS (FROM book_lines p WHERE p.team_abbr = s.team_abbr AND p.game_date = s.game_date)
            THEN 'no_line'
        WHEN NOT EXISTS (FROM complete_prices p WHERE p.team_abbr = s.team_abbr AND p.game_date = s.game_date)
            THEN 'incomplete_line'
        ELSE 'kept'
    END AS reason
    FROM team_scoring s
)
SELECT game_year, reason, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY game_year) AS year_share
FROM judged
GROUP BY game_year, reason
