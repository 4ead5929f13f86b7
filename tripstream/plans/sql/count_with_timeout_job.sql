-- Sessions per key closed by more than 100 ms of event-time silence.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM keyed_events WHERE key IS NOT NULL),
g AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY key ORDER BY ts) AS gap FROM e),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 100000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n FROM s GROUP BY key, sid
