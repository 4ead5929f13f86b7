-- Ride events with both endpoints inside the city box.
SELECT * FROM ride_events WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
