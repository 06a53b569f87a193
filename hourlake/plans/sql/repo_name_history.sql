WITH instants AS (
    SELECT repo_id, created_at, max(repo_name) AS repo_name
    FROM staged_rows
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY ALL
), renames AS (
    SELECT * FROM instants
    QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at)
)
SELECT
    repo_id,
    row_number() OVER in_time AS version,
    repo_name,
    created_at AS valid_from,
    lead(created_at) OVER in_time AS valid_to,
    lead(created_at) OVER in_time IS NULL AS is_current
FROM renames
WINDOW in_time AS (PARTITION BY repo_id ORDER BY created_at)
