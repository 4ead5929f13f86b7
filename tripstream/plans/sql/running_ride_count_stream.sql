-- Ride events per driver.
SELECT driver_id, count(*) AS n FROM ride_events GROUP BY driver_id
