-- Rides between each pair of start and end cells inside the city box.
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
),
city AS (
  SELECT ride_id, s.event_time AS event_time, CAST(floor((74.05 - abs(CAST(s.start_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(s.start_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS start_cell, CAST(floor((74.05 - abs(CAST(s.end_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(s.end_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS end_cell,
         s.start_lon AS start_lon, s.start_lat AS start_lat, s.end_lon AS end_lon, s.end_lat AS end_lat
  FROM pairs WHERE s IS NOT NULL AND CAST(s.start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(s.start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(s.end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(s.end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND NOT isnan(s.start_lon) AND NOT isnan(s.start_lat) AND NOT isnan(s.end_lon) AND NOT isnan(s.end_lat)
)
SELECT start_cell, end_cell, count(*) AS rides FROM city GROUP BY ALL
