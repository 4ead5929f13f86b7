-- START events.
SELECT * FROM ride_events WHERE is_start
