-- Ride events in event-time order, START first on ties, with their position.
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id, arrived_at) AS seq,
       ride_id, is_start, event_time, arrived_at
FROM ride_events WHERE event_time IS NOT NULL
