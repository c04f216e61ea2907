-- Each distinct team or banner text of the scoring grids, and the period that it opens.
-- uses: scoring_grid_rows
SELECT cells[2] AS "name", count(*) AS row_count, opens AS period FROM scoring_grid_rows GROUP BY cells[2], opens
