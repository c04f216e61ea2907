-- Each goalie's time on ice as text and in decimal minutes.
-- uses: promote_header, goalie_table
SELECT game_id, table_id, row_idx, shown.toi, typed.toi AS minutes
FROM promote_header shown
JOIN goalie_table typed USING (game_id, table_id, row_idx)
