-- Over and under bets by season and goal line, on the side that the latest note gives.
-- uses: scores_odds_table
WITH notes AS (
    SELECT team_abbr, game_date, lower(trim(total_side, ' ')) AS typed
    FROM total_sides
    QUALIFY row_number() OVER (PARTITION BY team_abbr, game_date ORDER BY note_id DESC) = 1
), bets AS (
    SELECT season, tot_handicap, tot_odds_numeric,
        CASE WHEN typed IN ('o', 'over') THEN 'over' WHEN typed IN ('u', 'under') THEN 'under' ELSE 'unknown' END AS side,
        sign(goals_game_total - tot_handicap) * CASE side WHEN 'over' THEN 1 WHEN 'under' THEN -1 END AS outcome
    FROM scores_odds_table
    LEFT JOIN notes USING (team_abbr, game_date)
)
SELECT season, tot_handicap, side, count(*) AS bets,
    sum((outcome = 1)::INT)::BIGINT AS wins,
    sum((outcome = 0)::INT)::BIGINT AS pushes,
    sum((outcome = -1)::INT)::BIGINT AS losses,
    avg(CASE outcome WHEN 1 THEN tot_odds_numeric - 1 ELSE outcome END) AS roi,
    avg(CASE WHEN outcome = 1 THEN tot_odds_numeric - 1 WHEN outcome < 1 THEN -1 END) AS roi_pushes_lost
FROM bets
GROUP BY ALL
