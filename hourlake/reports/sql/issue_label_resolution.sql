WITH steps AS (
    SELECT * FROM payload_fields WHERE event_type = 'IssuesEvent' AND repo_id IS NOT NULL AND issue_number IS NOT NULL
), issues AS (
    SELECT
        repo_id,
        issue_number,
        min(created_at) FILTER (action = 'opened') AS opened_at,
        CASE WHEN first(action ORDER BY created_at DESC, action = 'closed' DESC) = 'closed'
            THEN max(created_at) END AS closed_at
    FROM steps
    WHERE action IN ('opened', 'reopened', 'closed')
    GROUP BY repo_id, issue_number
), labelled AS (
    SELECT DISTINCT repo_id, issue_number, entry ->> '$.name' AS label
    FROM (SELECT repo_id, issue_number, unnest(payload -> '$.issue.labels[*]') AS entry FROM steps)
    WHERE json_type(entry, '$.name') = 'VARCHAR'
)
SELECT
    label,
    count(*) AS issues,
    count(DISTINCT repo_id) AS repos,
    count(closed_at) AS closed_issues,
    avg((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000) AS mean_hours_to_close
FROM labelled JOIN issues USING (repo_id, issue_number)
WHERE opened_at IS NOT NULL
GROUP BY label
