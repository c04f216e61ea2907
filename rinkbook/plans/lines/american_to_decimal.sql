-- Each quoted closing price of each market with its frequency and decimal odds.
-- uses: closing_prices
SELECT 'ml' AS market, ml_odds_amer AS odds_amer, count(*) AS row_count, ml_odds_numeric AS odds_numeric
FROM closing_prices GROUP BY ALL
UNION ALL
SELECT 'tot', tot_odds_amer, count(*), tot_odds_numeric FROM closing_prices GROUP BY ALL
UNION ALL
SELECT 'pl', pl_odds_amer, count(*), pl_odds_numeric FROM closing_prices GROUP BY ALL
