WITH loads AS (SELECT event_date, source_date, count(*) AS events FROM staged_rows GROUP BY ALL)
SELECT
    event_date,
    coalesce(sum(events) FILTER (source_date <= event_date), 0)::BIGINT AS first_total,
    sum(events)::BIGINT AS final_total,
    count(*) FILTER (source_date > event_date) AS restatements,
    max(source_date) AS settled_on,
    100::DOUBLE * (final_total - first_total) / final_total AS late_pct
FROM loads
GROUP BY event_date
