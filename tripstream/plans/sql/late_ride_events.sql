-- Ride events at or behind the 60-second bounded-disorder watermark.
WITH w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 60 SECOND AS wm
  FROM ride_events WHERE event_time IS NOT NULL)
SELECT ride_id, is_start, event_time, arrived_at,
       CAST(floor((epoch_us(wm) - epoch_us(event_time)) / 1000) AS BIGINT) AS lag_ms
FROM w WHERE event_time <= wm
