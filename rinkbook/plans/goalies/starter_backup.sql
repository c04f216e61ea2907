-- Each team's starters and backups by games played alone in 2021.
-- uses: solo_goalie_games
SELECT *, max(games) OVER (PARTITION BY team_abbr) AS team_goalie_max_st,
    if(games = team_goalie_max_st, 'START', 'BACK') AS starter_backup
FROM (SELECT player, team_abbr, count(*) AS games FROM solo_goalie_games GROUP BY player, team_abbr)
