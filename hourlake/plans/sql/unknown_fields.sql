WITH declared (parent, path, names) AS (VALUES
    ('root', '$', ['id', 'type', 'actor', 'repo', 'org', 'payload', 'public', 'created_at']),
    ('actor', '$.actor', ['id', 'login', 'display_login', 'gravatar_id', 'url', 'avatar_url']),
    ('repo', '$.repo', ['id', 'name', 'url']),
    ('org', '$.org', ['id', 'login', 'gravatar_id', 'url', 'avatar_url'])
), found AS (
    SELECT parent, names, source_date, unnest(json_keys(doc, path)) AS field_name
    FROM judged_lines JOIN declared ON verdict = 'good'
)
SELECT parent, field_name, count(*) AS line_count, min(source_date) AS first_date, max(source_date) AS last_date
FROM found
WHERE NOT list_contains(names, field_name)
GROUP BY ALL
