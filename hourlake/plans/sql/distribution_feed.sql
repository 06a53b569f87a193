SELECT event_type, count(*) AS event_count FROM staged_rows GROUP BY ALL
