-- Rows, nulls and distinct values of every column of the four tables. In CSV, the text NA stands for null.
WITH loaded_lines AS (
    SELECT nullif(COLUMNS(['team_abbr', 'season', 'home_away']), 'NA') AS "\0", game_date,
        COLUMNS(* EXCLUDE (team_abbr, season, home_away, game_date)) + 0 AS "\0"
    FROM book_lines
), cells AS (
    SELECT 'team_games' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_games)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'team_scoring', * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_scoring)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'goalie_games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM goalie_games)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'book_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loaded_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY table_name, column_name
