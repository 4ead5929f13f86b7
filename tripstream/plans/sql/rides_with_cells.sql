-- Every ride event with its start and end grid cells.
SELECT *, CASE WHEN NOT isnan(start_lon) AND NOT isnan(start_lat) THEN TRY_CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS start_cell,
          CASE WHEN NOT isnan(end_lon) AND NOT isnan(end_lat) THEN TRY_CAST(floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS end_cell
FROM ride_events
