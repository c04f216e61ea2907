-- The closing markets of every line, with decimal odds.
-- uses: closing_lines
SELECT *,
    if(ml_odds_amer < 0, (abs(ml_odds_amer) + 100) / abs(ml_odds_amer), 1 + ml_odds_amer / 100) AS ml_odds_numeric,
    if(tot_odds_amer < 0, (abs(tot_odds_amer) + 100) / abs(tot_odds_amer), 1 + tot_odds_amer / 100) AS tot_odds_numeric,
    if(pl_odds_amer < 0, (abs(pl_odds_amer) + 100) / abs(pl_odds_amer), 1 + pl_odds_amer / 100) AS pl_odds_numeric
FROM closing_lines
