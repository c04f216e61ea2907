-- The distinct moneyline bets for which both a score and a line exist.
SELECT DISTINCT game_id, game_date, team_abbr, close_ml, (total_goals > total_goals_alwd)::INT AS won,
    won * if(close_ml < 0, 1 + 100 / abs(close_ml), 1 + close_ml / 100) - 1 AS ml_net_ret
FROM team_scoring
JOIN book_lines USING (team_abbr, game_date)
WHERE total_goals IS NOT NULL AND total_goals_alwd IS NOT NULL AND isfinite(close_ml)
