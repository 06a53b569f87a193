SELECT
    timezone('UTC', earlier.hour_start + INTERVAL 1 HOUR) AS gap_start,
    timezone('UTC', later.hour_start) AS gap_end,
    date_diff('hour', earlier.hour_start, later.hour_start) - 1 AS gap_hours,
    earlier.events AS events_before,
    later.events AS events_after
FROM hourly_counts AS earlier ASOF JOIN hourly_counts AS later ON earlier.hour_start < later.hour_start
WHERE gap_hours > 0
