SELECT *, event_date IN (SELECT event_date FROM staged_rows WHERE source_date >= DATE '2026-03-01') AS touched
FROM daily_activity
