-- Each keyed event as a main row and a prefixed side copy.
SELECT 'main' AS tag, event_id, value, CAST(NULL AS VARCHAR) AS text FROM keyed_events
UNION ALL
SELECT 'side', event_id, value, 'sideout-' || CAST(value AS VARCHAR) FROM keyed_events
