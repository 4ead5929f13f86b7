-- Ride events inside the city box with their grid cells.
SELECT *, CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS start_cell, CAST(floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) AS end_cell
FROM ride_events WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)
