-- The games of 2021 in which a team used a single goalie.
-- uses: solo_goalie_rows
SELECT game_id, team_abbr, player, count(*) AS spells, sum(sa)::BIGINT AS sa, sum(ga)::BIGINT AS ga
FROM solo_goalie_rows
GROUP BY game_id, team_abbr, player
