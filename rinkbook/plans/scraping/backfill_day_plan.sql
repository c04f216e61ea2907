-- Every requested site and day, with its index address and the number of requests that cover it.
WITH ranges AS (
    SELECT site, try_cast(trim(date_from, ' ') AS DATE) AS first_day, try_cast(trim(date_to, ' ') AS DATE) AS last_day
    FROM crawl_requests
    WHERE regexp_full_match(date_from, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
      AND regexp_full_match(date_to, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
), days AS (
    SELECT site, first_day + unnest(range(last_day - first_day + 1))::INT AS game_date
    FROM ranges
    WHERE first_day <= last_day
)
SELECT site, game_date,
    site || '/boxscores/index.fcgi?month=' || month(game_date) || '&day=' || day(game_date)
        || '&year=' || year(game_date) AS query_url,
    count(*) AS requests
FROM days
GROUP BY site, game_date
