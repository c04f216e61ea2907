-- Each file's season with its start and end year.
WITH seasons AS (
    SELECT DISTINCT file_name,
        regexp_replace(regexp_replace(split_part(file_name, '/', -1), '^odds ', ''), '\.xlsx$', '') AS season
    FROM odds_rows
)
SELECT file_name, season,
    CASE WHEN regexp_full_match(season, '[0-9]{4}(-[0-9]{2})?') THEN season[1:4]::INT END AS start_year,
    CASE
        WHEN regexp_full_match(season, '[0-9]{4}') THEN season::INT
        WHEN regexp_full_match(season, '[0-9]{4}-[0-9]{2}') THEN 2000 + season[6:7]::INT
    END AS end_year
FROM seasons
