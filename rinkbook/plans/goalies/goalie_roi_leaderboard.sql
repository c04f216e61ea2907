-- The goalies with more than ten games, ranked by puck-line return.
-- uses: goalie_roi
SELECT *
FROM goalie_roi
WHERE games > 10
ORDER BY roi_pl DESC, player, team_abbr
