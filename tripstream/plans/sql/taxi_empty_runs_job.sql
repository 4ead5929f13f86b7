-- Each finished ride with the next one of its taxi.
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
linked AS (
  SELECT s.ride_id, s.taxi_id, s.end_lon, s.end_lat, e.event_time AS end_time,
         lead(s.ride_id) OVER w AS next_ride_id, lead(s.event_time) OVER w AS next_time,
         lead(s.start_lon) OVER w AS next_lon, lead(s.start_lat) OVER w AS next_lat
  FROM s JOIN e USING (ride_id)
  WINDOW w AS (PARTITION BY s.taxi_id ORDER BY s.event_time, s.ride_id)
)
SELECT ride_id, taxi_id, next_ride_id,
       CAST(floor((epoch_us(next_time) - epoch_us(end_time)) / 1000) AS BIGINT) AS idle_ms,
       110.25 * sqrt(CAST(end_lat - next_lat AS DOUBLE) ** 2
                     + (CAST(end_lon - next_lon AS DOUBLE) * cos(CAST(next_lat AS DOUBLE))) ** 2) AS empty_km
FROM linked WHERE next_ride_id IS NOT NULL
