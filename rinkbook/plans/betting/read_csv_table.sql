-- Through CSV, goalie rows stay as they are, except that the text NA stands for null.
SELECT * REPLACE (
    nullif(game_id, 'NA') AS game_id, nullif(team_abbr, 'NA') AS team_abbr,
    nullif(player, 'NA') AS player, nullif(decision, 'NA') AS decision)
FROM goalie_games
