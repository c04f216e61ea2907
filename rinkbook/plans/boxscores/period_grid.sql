-- The five periods of each team in each accepted game.
-- uses: resolve_shootout
SELECT * EXCLUDE (goals) FROM resolve_shootout
