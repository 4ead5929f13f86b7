-- Keyed events with the 20-second bounded-disorder watermark in force on arrival.
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 20 SECOND AS watermark
  FROM keyed_events)
SELECT event_id, key, ts, watermark, coalesce(ts <= watermark, false) AS is_late FROM w
