-- Each ride's START joined to its fare.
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
),
starts AS (SELECT ride_id, unnest(s) FROM pairs WHERE s IS NOT NULL)
SELECT s.ride_id, s.event_time, s.start_lon, s.start_lat, s.end_lon, s.end_lat, s.passenger_cnt, s.taxi_id, s.driver_id,
       f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id, f.start_time AS fare_start_time,
       f.payment_type AS fare_payment_type, f.tip AS fare_tip, f.tolls AS fare_tolls, f.total_fare AS fare_total_fare
FROM starts s JOIN latest_fares f ON s.ride_id = f.ride_id
