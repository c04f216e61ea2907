-- The index pages at which each request starts and ends.
SELECT request_id, site, range_end, try_cast(trim(typed, ' ') AS DATE) AS game_date,
    site || strftime(game_date, '/boxscores/index.fcgi?month=%-m&day=%-d&year=') || year(game_date) AS query_url
FROM (UNPIVOT crawl_requests ON date_from, date_to INTO NAME range_end VALUE typed)
WHERE regexp_full_match(typed, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND game_date IS NOT NULL
