-- The rows per day of the three box-score tables.
SELECT 'team_games' AS table_name, game_date, count(*) AS row_count FROM team_games GROUP BY game_date
UNION ALL SELECT 'team_scoring', game_date, count(*) FROM team_scoring GROUP BY game_date
UNION ALL SELECT 'goalie_games', game_date, count(*) FROM goalie_games GROUP BY game_date
