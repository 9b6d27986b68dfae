SELECT log_name, event_id, user_name, event_time, week_start, entity_key, host, detail, off_hours
FROM _all_events
WHERE entity_key IS NOT NULL
