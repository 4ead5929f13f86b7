-- Hourly tips per driver, dropping fares whose hour closed before they arrived.
WITH w AS (
  SELECT *, max(start_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm,
         to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) AS window_end
  FROM fare_events WHERE start_time IS NOT NULL)
SELECT window_end, driver_id, coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips, count(*) AS fares
FROM w WHERE NOT coalesce(wm >= window_end, false)
GROUP BY ALL
