-- What changes in the settled bets when late games and lines arrive.
-- uses: scores_odds_table, resettled_bets
SELECT game_id, game_date, team_abbr, opp_abbr, team_days_off, opp_days_off, puck_difference, ml_odds_amer,
    count(*) FILTER (NOT refreshed) AS rows_before, count(*) FILTER (refreshed) AS rows_after
FROM (SELECT *, false AS refreshed FROM scores_odds_table UNION ALL SELECT *, true FROM resettled_bets)
GROUP BY ALL
HAVING rows_before <> rows_after
