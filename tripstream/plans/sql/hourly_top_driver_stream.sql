-- Hourly top driver over fares kept by an in-order watermark (a fare whose hour had closed is dropped).
WITH w AS (
  SELECT *, max(start_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm,
         to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) AS window_end
  FROM fare_events WHERE start_time IS NOT NULL),
k AS (SELECT window_end, driver_id, coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips
      FROM w WHERE NOT coalesce(wm >= window_end, false) GROUP BY ALL)
SELECT window_end, driver_id, tips FROM k
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) = 1
