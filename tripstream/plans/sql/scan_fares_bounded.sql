-- Fares starting less than 72 hours after the earliest start time.
SELECT * FROM fare_events
WHERE start_time < (SELECT min(start_time) FROM fare_events) + INTERVAL 72 HOUR
