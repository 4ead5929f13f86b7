-- Earliest START per driver (ties: lowest ride_id).
SELECT driver_id, ride_id, event_time FROM ride_events
WHERE is_start AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_time, ride_id) = 1
