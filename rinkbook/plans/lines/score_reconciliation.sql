-- Where the sportsbook's scores contradict the box scores.
WITH compared AS (
    SELECT game_id, game_date, team_abbr,
        unnest(['q1', 'q2', 'q3', 'total']) AS field,
        unnest([box.q1, box.q2, box.q3, box.total_goals]) AS box_goals,
        unnest([book.q1, book.q2, book.q3, book.total]) AS book_goals
    FROM team_scoring box
    JOIN book_lines book USING (team_abbr, game_date)
)
SELECT DISTINCT * FROM compared WHERE box_goals <> book_goals
