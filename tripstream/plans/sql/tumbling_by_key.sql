-- Per key and 5-second window: events and sum of values.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM keyed_events WHERE key IS NOT NULL)
SELECT key, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       count(*) AS n, sum(value) AS total
FROM e GROUP BY ALL
