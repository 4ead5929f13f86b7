-- Every START row paired with every fare row of the same ride.
SELECT r.ride_id, r.event_time, r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.passenger_cnt, r.taxi_id, r.driver_id,
       f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id, f.start_time AS fare_start_time,
       f.payment_type AS fare_payment_type, f.tip AS fare_tip, f.tolls AS fare_tolls, f.total_fare AS fare_total_fare
FROM ride_events r JOIN fare_events f ON r.ride_id = f.ride_id
WHERE r.is_start
