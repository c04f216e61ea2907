-- Each team's goals by the summary, by its skaters and by the other side's goalies, with the game's verdict.
-- uses: scoring_table, skater_table, goalie_table
WITH counted AS (
    SELECT game_id, game_date, team_abbr, total_goals - shtout AS summary_goals,
        (SELECT if(count(goals) = count(*), sum(goals), NULL)::BIGINT FROM skater_table AS skater
         WHERE skater.game_id = own.game_id AND skater.team_abbr = own.team_abbr) AS skater_goals,
        (SELECT if(count(ga) = count(*), sum(ga), NULL)::BIGINT FROM goalie_table AS goalie
         WHERE goalie.game_id = own.game_id AND goalie.team_abbr <> own.team_abbr) AS goalie_goals
    FROM scoring_table AS own
)
SELECT *, CASE
    WHEN bool_or(summary_goals <> skater_goals OR summary_goals <> goalie_goals) OVER game THEN 'conflict'
    WHEN bool_or(skater_goals IS NULL AND goalie_goals IS NULL) OVER game THEN 'unchecked'
    ELSE 'confirmed'
END AS verdict
FROM counted
WINDOW game AS (PARTITION BY game_id)
