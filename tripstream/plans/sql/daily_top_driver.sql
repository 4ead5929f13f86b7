-- Top-tipped driver of every UTC day.
WITH latest_fares AS (
  SELECT * FROM fare_events
  QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY arrived_at DESC, total_fare DESC, taxi_id DESC, driver_id DESC, start_time DESC NULLS LAST,
             payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC) = 1
),
daily AS (
  SELECT to_timestamp((floor(epoch(start_time) / 86400) + 1) * 86400) AS window_end, driver_id,
         coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips
  FROM latest_fares WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT window_end, driver_id, tips FROM daily
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) = 1
