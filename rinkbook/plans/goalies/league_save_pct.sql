-- The save percentage of all goalies together.
-- uses: real_goalies
SELECT (sum(sa) - sum(ga)) / nullif(sum(sa), 0) AS agg_sv_pct FROM real_goalies
