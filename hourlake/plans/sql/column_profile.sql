WITH cells AS (
    SELECT
        source_date,
        unnest(['id', 'type', 'actor.id', 'actor.login', 'repo.id', 'repo.name', 'org.login', 'public', 'created_at'])
            AS column_name,
        unnest([
            id, type, actor.id::VARCHAR, actor.login, repo.id::VARCHAR, repo.name, org.login, public::VARCHAR,
            epoch_us(created_at)::VARCHAR
        ]) AS cell
    FROM raw_events
)
SELECT
    source_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
