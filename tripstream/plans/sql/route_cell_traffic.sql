-- Rides whose straight west-to-east route between start and end cells passes each cell.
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
),
ends AS (
  SELECT ride_id,
         CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) AS BIGINT) AS x1,
         CAST(floor((41.0 - CAST(start_lat AS DOUBLE)) / 0.00125) AS BIGINT) AS y1,
         CAST(floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) AS BIGINT) AS x2,
         CAST(floor((41.0 - CAST(end_lat AS DOUBLE)) / 0.00125) AS BIGINT) AS y2
  FROM city),
o AS (
  SELECT ride_id,
         CASE WHEN x1 > x2 THEN x2 ELSE x1 END AS ax, CASE WHEN x1 > x2 THEN y2 ELSE y1 END AS ay,
         CASE WHEN x1 > x2 THEN x1 ELSE x2 END AS ex, CASE WHEN x1 > x2 THEN y1 ELSE y2 END AS ey
  FROM ends),
g AS (SELECT ride_id, ax, ay, ex - ax AS dx, ey - ay AS dy, abs(ey - ay) / ((ex - ax) + 1e-8) AS m FROM o),
cols AS (SELECT ride_id, ax, ay, dx, dy, m, unnest(range(0, dx + 1)) AS i FROM g),
spans AS (
  SELECT ride_id, ax, ay, dx, dy, i,
         CASE WHEN i = 0 THEN 0 ELSE CAST(floor((((i - 1) + 0.5) * m - 0.5) + 0.05) AS BIGINT) + 1 END AS lo,
         CASE WHEN i = dx THEN abs(dy) ELSE CAST(floor(((i + 0.5) * m - 0.5) - 0.05) AS BIGINT) + 1 END AS hi_raw
  FROM cols),
cells AS (
  SELECT ride_id, (ax + i) + 250 * (ay + sign(dy) * j) AS cell
  FROM (SELECT *, unnest(range(lo, (CASE WHEN i = dx THEN hi_raw ELSE greatest(lo, hi_raw) END) + 1)) AS j FROM spans))
SELECT CAST(cell AS INTEGER) AS cell, count(DISTINCT ride_id) AS rides FROM cells GROUP BY ALL
