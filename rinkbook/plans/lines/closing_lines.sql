-- The closing markets of every line.
SELECT team_abbr, game_date, season,
    if(isfinite(close_ml), close_ml, NULL) AS ml_odds_amer,
    if(isfinite(close_total), close_total, NULL) AS tot_handicap,
    if(isfinite(close_total_odds), close_total_odds, NULL) AS tot_odds_amer,
    if(isfinite(puck_line), puck_line, NULL) AS pl_handicap,
    if(isfinite(puck_line_odds), puck_line_odds, NULL) AS pl_odds_amer
FROM book_lines
