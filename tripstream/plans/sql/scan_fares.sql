-- Fares with a start time.
SELECT * FROM fare_events WHERE start_time IS NOT NULL
