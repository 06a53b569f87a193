SELECT 'stage_events' AS relation, 'view' AS kind, count(*) AS row_count, count(*) AS events,
    NULL::BIGINT AS actor_total
FROM staged_rows
UNION ALL
SELECT 'daily_activity', 'table', count(*), coalesce(sum(total_events), 0)::BIGINT,
    coalesce(sum(unique_actors), 0)::BIGINT
FROM daily_activity
UNION ALL
SELECT 'event_type_summary', 'table', count(*), coalesce(sum(event_count), 0)::BIGINT,
    coalesce(sum(unique_actors), 0)::BIGINT
FROM event_type_summary
UNION ALL
SELECT 'hourly_activity', 'table', count(*), coalesce(sum(total_events), 0)::BIGINT,
    coalesce(sum(unique_actors), 0)::BIGINT
FROM hourly_activity
