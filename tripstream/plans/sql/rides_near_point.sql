-- Ride events whose own position lies within 1.5 km of (-73.98, 40.75).
WITH own AS (
  SELECT ride_id, is_start, arrived_at,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM ride_events),
d AS (
  SELECT ride_id, is_start, arrived_at,
         110.25 * sqrt(pow(CAST(CAST(40.75 AS FLOAT) - lat AS DOUBLE), 2)
                       + pow(CAST(CAST(-73.98 AS FLOAT) - lon AS DOUBLE) * cos(CAST(lat AS DOUBLE)), 2)) AS distance_km
  FROM own)
SELECT * FROM d WHERE NOT isnan(distance_km) AND distance_km <= 1.5
