-- The goalie rows that name somebody.
SELECT *
FROM goalie_games
WHERE player <> 'Empty Net'
