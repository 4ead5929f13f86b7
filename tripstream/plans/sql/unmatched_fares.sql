-- STARTs without a fare and fares without a START.
WITH latest_fares AS (
  SELECT * FROM fare_events
  QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY arrived_at DESC, total_fare DESC, taxi_id DESC, driver_id DESC, start_time DESC NULLS LAST,
             payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC) = 1
),
last_events AS (
  SELECT ride_id, is_start,
         {'event_time': event_time, 'start_lon': start_lon, 'start_lat': start_lat,
          'end_lon': end_lon, 'end_lat': end_lat, 'passenger_cnt': passenger_cnt,
          'taxi_id': taxi_id, 'driver_id': driver_id} AS r
  FROM ride_events WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ride_id, is_start
    ORDER BY arrived_at DESC, event_time DESC, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST,
             end_lon DESC NULLS LAST, end_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST,
             taxi_id DESC, driver_id DESC) = 1
),
pairs AS (
  SELECT ride_id, any_value(r) FILTER (WHERE is_start) AS s, any_value(r) FILTER (WHERE NOT is_start) AS e
  FROM last_events GROUP BY ride_id
)
SELECT p.ride_id, 'ride' AS side, p.s.driver_id AS driver_id, p.s.event_time AS time
FROM pairs p WHERE p.s IS NOT NULL AND p.ride_id NOT IN (SELECT ride_id FROM latest_fares)
UNION ALL
SELECT f.ride_id, 'fare', f.driver_id, f.start_time
FROM latest_fares f WHERE f.ride_id NOT IN (SELECT ride_id FROM pairs WHERE s IS NOT NULL)
