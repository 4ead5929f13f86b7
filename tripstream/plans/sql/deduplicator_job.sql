-- First-arrived event per non-null key.
SELECT event_id, key, ts, value, arrived_at FROM keyed_events WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY arrived_at, ts, event_id) = 1
