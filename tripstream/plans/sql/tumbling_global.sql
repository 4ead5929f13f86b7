-- Per 5-second window over all keys: events, distinct keys and sum of values.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM keyed_events)
SELECT to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       count(*) AS n, count(DISTINCT key) AS keys, sum(value) AS total
FROM e GROUP BY ALL
