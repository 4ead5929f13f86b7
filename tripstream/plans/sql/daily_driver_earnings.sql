-- Fares, tips, tolls and totals per driver and UTC day.
WITH latest_fares AS (
  SELECT * FROM fare_events
  QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY arrived_at DESC, total_fare DESC, taxi_id DESC, driver_id DESC, start_time DESC NULLS LAST,
             payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC) = 1
)
SELECT driver_id, CAST(to_timestamp(floor(epoch(start_time) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS fares,
       coalesce(sum(CAST(tip AS DOUBLE)), 0.0) AS tips,
       coalesce(sum(CAST(tolls AS DOUBLE)), 0.0) AS tolls,
       coalesce(sum(CAST(total_fare AS DOUBLE)), 0.0) AS total
FROM latest_fares WHERE start_time IS NOT NULL GROUP BY ALL
