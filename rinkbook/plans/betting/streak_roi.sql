-- The moneyline return by the streak that the team brought into the game.
-- uses: team_results, scores_odds_table
WITH outcomes AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'T' END AS kind,
        row_number() OVER (PARTITION BY team_abbr, season_year ORDER BY game_date, game_id) AS game_no
    FROM team_results
), runs AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY team_abbr, season_year, kind ORDER BY game_no) AS run
    FROM outcomes
), lengths AS (
    SELECT *, row_number() OVER (PARTITION BY team_abbr, season_year, kind, run ORDER BY game_no) AS so_far FROM runs
), streaks AS (
    SELECT game_id, team_abbr, lag(kind) OVER season AS streak_kind, (lag(so_far) OVER season)::INT AS streak_length
    FROM lengths
    WINDOW season AS (PARTITION BY team_abbr, season_year ORDER BY game_no)
)
SELECT streak_kind, streak_length, count(*) AS bets, sum(win_loss_res_binary)::BIGINT AS wins, avg(ml_net_ret) AS roi_ml
FROM scores_odds_table
JOIN streaks USING (game_id, team_abbr)
WHERE streak_kind IS NOT NULL
GROUP BY streak_kind, streak_length
