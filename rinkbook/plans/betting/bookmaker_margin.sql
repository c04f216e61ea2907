-- The overround of each game and the home side's chance without it.
-- uses: game_results, closing_prices
WITH best AS (
    SELECT team_abbr, game_date, max(ml_odds_numeric) AS price
    FROM closing_prices
    WHERE ml_odds_numeric <> 1
    GROUP BY team_abbr, game_date
)
SELECT g.game_id, g.game_date, h.price AS home_price, a.price AS away_price,
    1 / h.price + 1 / a.price AS overround, 1 / h.price / overround AS home_fair_prob
FROM game_results g
JOIN best h ON h.team_abbr = g.home_team AND h.game_date = g.game_date
JOIN best a ON a.team_abbr = g.away_team AND a.game_date = g.game_date
