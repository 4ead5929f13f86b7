-- Ride events with an event time.
SELECT * FROM ride_events WHERE event_time IS NOT NULL
