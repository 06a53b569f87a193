-- Every date from that of the first event to that of the last.
SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM staged_rows
