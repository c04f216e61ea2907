-- Returns at the opening and the closing moneyline, by the way that the price moved.
-- uses: team_results
WITH prices AS (
    SELECT DISTINCT team_abbr, game_date, season, open_ml, close_ml,
        if(open_ml < 0, (abs(open_ml) + 100) / abs(open_ml), 1 + open_ml / 100) AS opening,
        if(close_ml < 0, (abs(close_ml) + 100) / abs(close_ml), 1 + close_ml / 100) AS closing
    FROM book_lines
    WHERE isfinite(open_ml) AND isfinite(close_ml) AND open_ml <> 0 AND close_ml <> 0
)
SELECT season,
    CASE WHEN closing < opening THEN 'shortened' WHEN closing > opening THEN 'drifted' ELSE 'flat' END AS movement,
    count(*) AS bets, count(*) FILTER (goals_for > goals_against) AS wins,
    avg(if(goals_for > goals_against, opening - 1, -1)) AS roi_open,
    avg(if(goals_for > goals_against, closing - 1, -1)) AS roi_close
FROM prices
JOIN team_results USING (team_abbr, game_date)
GROUP BY season, movement
