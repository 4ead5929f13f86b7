-- Last-arrived row per ride and event kind.
SELECT * FROM ride_events
QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrived_at DESC, event_time DESC NULLS LAST,
                           start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id) = 1
