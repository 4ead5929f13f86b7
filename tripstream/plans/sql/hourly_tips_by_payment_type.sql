-- Fares and tips per UTC hour and normalised payment type.
WITH latest_fares AS (
  SELECT * FROM fare_events
  QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY arrived_at DESC, total_fare DESC, taxi_id DESC, driver_id DESC, start_time DESC NULLS LAST,
             payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC) = 1
)
SELECT to_timestamp((floor(epoch(start_time) / 3600) + 1) * 3600) AS window_end,
       upper(trim(payment_type)) AS payment_type,
       count(*) AS fares, coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips
FROM latest_fares WHERE start_time IS NOT NULL GROUP BY ALL
