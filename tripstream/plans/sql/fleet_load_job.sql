-- Per hour, rides under way counted at the hour's start and at each START within it.
WITH last_events AS (
  SELECT * FROM ride_events WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ride_id, is_start
    ORDER BY arrived_at DESC, event_time DESC, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST,
             end_lon DESC NULLS LAST, end_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST,
             taxi_id DESC, driver_id DESC) = 1
),
s AS (SELECT * FROM last_events WHERE is_start),
e AS (SELECT * FROM last_events WHERE NOT is_start),
r AS (
  SELECT epoch_us(s.event_time) AS a, epoch_us(e.event_time) AS b
  FROM s JOIN e USING (ride_id) WHERE e.event_time > s.event_time
),
pieces AS (
  SELECT h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b
  FROM (SELECT a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM r)
),
levels AS (
  SELECT t.h, t.a, count(*) AS n
  FROM (SELECT DISTINCT h, a FROM pieces) t JOIN pieces p ON p.h = t.h AND p.a <= t.a AND p.b > t.a
  GROUP BY t.h, t.a
)
SELECT make_timestamptz((h + 1) * 3600000000) AS window_end, peak_rides, ride_minutes
FROM (SELECT h, max(n) AS peak_rides FROM levels GROUP BY h)
JOIN (SELECT h, sum(b - a) / 60000000.0 AS ride_minutes FROM pieces GROUP BY h) USING (h)
