WITH issues AS (
    SELECT repo_id, issue_number, actor_login AS author, created_at AS opened_at
    FROM payload_fields
    WHERE event_type = 'IssuesEvent' AND action = 'opened' AND repo_id IS NOT NULL AND issue_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, issue_number ORDER BY created_at, actor_login NULLS LAST) = 1
), comments AS (
    SELECT * FROM payload_fields WHERE event_type = 'IssueCommentEvent' AND NOT ends_with(actor_login, '[bot]')
)
SELECT
    issues.repo_id, issues.issue_number AS number, author, opened_at,
    count(DISTINCT event_id) AS responses,
    min(created_at) AS first_response_at,
    (epoch_us(min(created_at)) - epoch_us(opened_at)) / 3600000000 AS wait_hours
FROM issues LEFT JOIN comments
    ON issues.repo_id = comments.repo_id AND issues.issue_number = comments.issue_number
    AND created_at >= opened_at AND actor_login IS DISTINCT FROM author
GROUP BY issues.repo_id, issues.issue_number, author, opened_at
