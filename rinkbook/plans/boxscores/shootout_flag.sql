-- Whether each team won a shootout, and whether anybody did.
-- uses: scoring_table
SELECT game_id, team_abbr, shtout, shootout_flag FROM scoring_table
