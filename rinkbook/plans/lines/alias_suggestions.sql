-- The closest known spelling within one edit of each unmapped one, found by trying them all.
-- uses: unmapped_team_names
WITH unknown_names AS (
    SELECT team, nullif(lower(regexp_replace(team, '[^A-Za-z0-9]', '', 'g')), '') AS plain FROM unmapped_team_names
), known_names AS (
    SELECT team, team_abbr, nullif(lower(regexp_replace(team, '[^A-Za-z0-9]', '', 'g')), '') AS plain
    FROM team_aliases
    WHERE team_abbr IS NOT NULL
)
SELECT u.team, k.team AS known_team, k.team_abbr, levenshtein(u.plain, k.plain)::INT AS edits
FROM unknown_names u
LEFT JOIN known_names k ON levenshtein(u.plain, k.plain) <= 1
QUALIFY row_number() OVER (PARTITION BY u.team ORDER BY edits, k.team, k.team_abbr) = 1
