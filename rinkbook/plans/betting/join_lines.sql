-- Every scoring row with the closing prices of its team and date.
-- uses: closing_prices
SELECT team_abbr, game_date, s.* EXCLUDE (team_abbr, game_date), p.* EXCLUDE (team_abbr, game_date)
FROM team_scoring s
LEFT JOIN closing_prices p USING (team_abbr, game_date)
