-- Each archive row's game id and table id.
SELECT fetch_id, game_date,
    regexp_replace(split_part(boxscore_url, '/', -1), '\.html$', '') AS game_id,
    regexp_replace(regexp_replace(xpath, '^//\*\[@id="', ''), '"\]$', '') AS table_id,
    grid, error
FROM raw_tables
