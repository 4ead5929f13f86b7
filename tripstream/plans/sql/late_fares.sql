-- Fares whose start_time is before the greatest start_time of earlier arrivals.
WITH w AS (
  SELECT *, max(start_time) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
  FROM fare_events)
SELECT ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare, arrived_at
FROM w WHERE start_time IS NOT NULL AND start_time < wm
