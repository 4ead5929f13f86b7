-- Legacy whole-degree heading of each ride (IEEE signed zeros).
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
h AS (SELECT ride_id, CAST(s.end_lat - s.start_lat AS DOUBLE) AS a,
             CAST(s.end_lon - s.start_lon AS DOUBLE) * cos(CAST(s.start_lat AS DOUBLE)) AS b
      FROM pairs WHERE s IS NOT NULL)
SELECT ride_id, CASE WHEN a IS NULL OR b IS NULL OR isnan(a) OR isnan(b) THEN NULL
                     ELSE CAST(trunc(degrees(atan2(a, b))) AS INTEGER) + 179 END AS heading
FROM h
