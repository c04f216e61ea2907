-- Fetches and failures per UTC hour.
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER (html IS NULL) AS failed,
    count(*) FILTER (contains(url, '/boxscores/index.fcgi?')) AS index_fetches,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM site_pages)
GROUP BY hour_start
