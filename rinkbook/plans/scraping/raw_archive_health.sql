-- Volume, repeats and failures of the archive per day and kind of table.
WITH kinds AS (
    SELECT *, coalesce(
        list_filter(['goalies', 'skaters', 'adv', 'penalty', 'scoring'], lambda word: contains(xpath, word))[1],
        'other') AS kind
    FROM raw_tables
), counted AS (
    SELECT *, count(error) OVER (PARTITION BY game_date, kind, error) AS same_errors FROM kinds
)
SELECT game_date, kind,
    count(*) AS stored_rows,
    count(DISTINCT (boxscore_url, xpath)) AS distinct_tables,
    count(DISTINCT boxscore_url) AS games,
    count(*) FILTER (coalesce(len(grid), 0) = 0) AS failed_rows,
    first(error ORDER BY same_errors DESC, error) AS top_error
FROM counted
GROUP BY game_date, kind
