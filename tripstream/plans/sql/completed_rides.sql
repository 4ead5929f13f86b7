-- Rides with both START and END.
WITH last_events AS (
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
SELECT ride_id, s.driver_id AS driver_id, s.taxi_id AS taxi_id, s.event_time AS start_time, e.event_time AS end_time,
       CAST(floor((epoch_us(e.event_time) - epoch_us(s.event_time)) / 1000) AS BIGINT) AS duration_ms,
       s.start_lon AS start_lon, s.start_lat AS start_lat, s.end_lon AS end_lon, s.end_lat AS end_lat
FROM pairs WHERE s IS NOT NULL AND e IS NOT NULL
