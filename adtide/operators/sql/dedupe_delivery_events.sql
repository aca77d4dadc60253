-- The event log with one row per event_id (copies are identical rows).
SELECT DISTINCT * FROM delivery_events
