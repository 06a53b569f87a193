SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (VALUES
    ('staging', 'event_id', 'not_null', 'error', (SELECT count(*) - count(event_id) FROM staged_rows)),
    ('staging', 'event_type', 'not_null', 'error', (SELECT count(*) - count(event_type) FROM staged_rows)),
    ('staging', 'created_at', 'not_null', 'error', (SELECT count(*) - count(created_at) FROM staged_rows)),
    ('staging', 'event_date', 'not_null', 'error', (SELECT count(*) - count(event_date) FROM staged_rows)),
    ('staging', 'event_id', 'unique', 'warn', (SELECT count(*) FROM check_unique)),
    ('staging', 'event_type', 'accepted_values', 'warn', (SELECT count(*) FROM check_accepted_values)),
    ('daily', 'event_date', 'not_null', 'error', (SELECT count(*) - count(event_date) FROM daily_activity)),
    ('daily', 'total_events', 'not_null', 'error', (SELECT count(*) - count(total_events) FROM daily_activity)),
    ('daily', 'event_date', 'unique', 'error', (SELECT count(*) - count(DISTINCT event_date) FROM daily_activity)),
    ('type_summary', 'event_type', 'not_null', 'error', (SELECT count(*) - count(event_type) FROM event_type_summary)),
    ('type_summary', 'event_count', 'not_null', 'error', (SELECT count(*) - count(event_count)
        FROM event_type_summary)),
    ('type_summary', 'event_type', 'unique', 'error', (SELECT count(*) - count(DISTINCT event_type)
        FROM event_type_summary))
) AS checks (model, column_name, check_name, severity, failures)
