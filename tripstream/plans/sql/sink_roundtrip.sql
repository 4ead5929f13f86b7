-- The fare feed, unchanged.
SELECT * FROM fare_events
