WITH changes AS (
    SELECT id, type, actor_login, repo_name, created_at, source_date
    FROM judged_lines
    WHERE verdict = 'good' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_date DESC, source_hour DESC, line_id DESC) = 1
)
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM raw_events WHERE id = changes.id) THEN 'updated' ELSE 'inserted' END AS origin
FROM changes
UNION ALL
SELECT id, type, actor.login, repo.name, created_at, source_date, 'kept'
FROM raw_events ANTI JOIN changes USING (id)
