SELECT event_type, count(*) AS events, min(event_date) AS first_seen_date, max(event_date) AS last_seen_date
FROM staged_rows
WHERE event_type NOT IN (SELECT accepted FROM accepted_types)
GROUP BY event_type
