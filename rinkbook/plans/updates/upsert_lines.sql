-- The stored lines after newly compiled sheets are merged in.
-- uses: lines_table
WITH incoming AS (
    SELECT DISTINCT * FROM lines_table WHERE team_abbr IS NOT NULL AND game_date IS NOT NULL
)
SELECT *, 'kept' AS outcome FROM book_lines ANTI JOIN incoming USING (team_abbr, game_date)
UNION ALL
SELECT *, if(
    EXISTS (FROM book_lines b WHERE b.team_abbr = i.team_abbr AND b.game_date = i.game_date), 'replaced', 'added')
FROM incoming i
