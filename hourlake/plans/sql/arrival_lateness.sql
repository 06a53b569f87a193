SELECT
    source_date - event_date AS lag_days,
    count(*) AS events,
    count(DISTINCT event_date) AS event_days,
    100::DOUBLE * count(*) / sum(count(*)) OVER () AS pct,
    100::DOUBLE * sum(count(*)) OVER (ORDER BY source_date - event_date) / sum(count(*)) OVER () AS cumulative_pct
FROM staged_rows
GROUP BY source_date - event_date
