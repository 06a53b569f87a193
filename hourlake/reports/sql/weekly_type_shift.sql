WITH counts AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, event_type, count(*) AS events
    FROM staged_rows
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        100::DOUBLE * events / sum(events) OVER (PARTITION BY week_start) AS pct,
        rank() OVER (PARTITION BY week_start ORDER BY events DESC) AS type_rank
    FROM counts
)
SELECT *, (
    SELECT sum(CASE WHEN event_type = current.event_type THEN pct ELSE 0 END)
    FROM shares WHERE week_start = current.week_start - 7
) AS previous_pct
FROM shares AS current
