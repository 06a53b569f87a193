WITH hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hourly_counts
), levels AS (
    SELECT
        timezone('UTC', hour_start) AS hour_start,
        coalesce(events, 0) AS events,
        median(coalesce(events, 0)) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS expected
    FROM hours LEFT JOIN hourly_counts USING (hour_start)
)
SELECT *, CASE WHEN events > 3 * expected THEN 'spike' WHEN 3 * events < expected THEN 'dip' ELSE 'normal'
    END AS verdict
FROM levels
