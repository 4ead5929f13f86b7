-- Hourly tips per driver over on-time fares, labelled hour end minus 1 ms.
WITH w AS (
  SELECT *, max(start_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
  FROM fare_events)
SELECT to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) - INTERVAL 1 MILLISECOND AS window_end, driver_id,
       coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips
FROM w WHERE start_time IS NOT NULL AND NOT coalesce(start_time < wm, false)
GROUP BY ALL
