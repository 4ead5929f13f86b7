-- Sessions of ride events per driver closed by more than 30 minutes of silence.
WITH e AS (SELECT DISTINCT * FROM ride_events WHERE event_time IS NOT NULL),
g AS (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY driver_id ORDER BY event_time) AS gap FROM e),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY driver_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT driver_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM s GROUP BY driver_id, sid
