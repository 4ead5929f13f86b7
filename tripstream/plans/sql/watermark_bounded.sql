-- Hourly ride-event counts under a 60-second bounded-disorder watermark.
WITH w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 60 SECOND AS wm,
         to_timestamp((floor(epoch(event_time) / 3600) + 1) * 3600) AS window_end
  FROM ride_events WHERE event_time IS NOT NULL)
SELECT window_end, count(*) AS events, count(*) FILTER (WHERE is_start) AS starts
FROM w WHERE NOT coalesce(wm >= window_end, false)
GROUP BY ALL
