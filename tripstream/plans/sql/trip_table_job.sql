-- START, END and fare of every ride; what is missing is null.
WITH last_events AS (
  SELECT * FROM ride_events WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ride_id, is_start
    ORDER BY arrived_at DESC, event_time DESC, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST,
             end_lon DESC NULLS LAST, end_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST,
             taxi_id DESC, driver_id DESC) = 1
),
s AS (SELECT * FROM last_events WHERE is_start),
e AS (SELECT * FROM last_events WHERE NOT is_start),
f AS (
  SELECT * FROM fare_events
  QUALIFY row_number() OVER (
    PARTITION BY ride_id ORDER BY arrived_at DESC, total_fare DESC NULLS LAST, taxi_id DESC, driver_id DESC,
    payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC NULLS LAST) = 1
),
ids AS (SELECT ride_id FROM last_events UNION SELECT ride_id FROM f)
SELECT ids.ride_id, coalesce(s.taxi_id, e.taxi_id, f.taxi_id) AS taxi_id,
       coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
       s.event_time AS start_time, e.event_time AS end_time, s.passenger_cnt,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM ids LEFT JOIN s USING (ride_id) LEFT JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)
