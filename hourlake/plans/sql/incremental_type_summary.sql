WITH logins AS (
    SELECT event_type, actor_login, count(*) FILTER (source_date >= DATE '2026-03-01') AS added, count(*) AS events
    FROM staged_rows
    GROUP BY ALL
), additions AS (
    SELECT event_type, sum(added)::BIGINT AS events_added, count(actor_login) FILTER (added = events) AS actors_added
    FROM logins
    GROUP BY ALL
)
SELECT * FROM event_type_summary JOIN additions USING (event_type)
