-- Running count of ride events per driver in arrival order.
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY arrived_at) AS n FROM ride_events
