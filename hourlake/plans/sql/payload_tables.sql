WITH fields (event_type, list, path, kind) AS (
    VALUES
    ('PushEvent', NULL, 'ref', 'VARCHAR'), ('PushEvent', NULL, 'size', 'BIGINT'),
    ('PushEvent', 'commits', 'sha', 'VARCHAR'), ('PushEvent', 'commits', 'message', 'VARCHAR'),
    ('PushEvent', 'commits', 'author.name', 'VARCHAR'),
    ('PullRequestEvent', NULL, 'action', 'VARCHAR'), ('PullRequestEvent', NULL, 'number', 'BIGINT'),
    ('PullRequestEvent', NULL, 'pull_request.merged', 'BOOLEAN'),
    ('PullRequestEvent', NULL, 'pull_request.base.repo.language', 'VARCHAR'),
    ('PullRequestReviewEvent', NULL, 'pull_request.number', 'BIGINT'),
    ('PullRequestReviewEvent', NULL, 'review.state', 'VARCHAR'),
    ('IssuesEvent', NULL, 'action', 'VARCHAR'), ('IssuesEvent', NULL, 'issue.number', 'BIGINT'),
    ('IssuesEvent', 'issue.labels', 'name', 'VARCHAR'),
    ('IssueCommentEvent', NULL, 'issue.number', 'BIGINT'), ('IssueCommentEvent', NULL, 'comment.body', 'VARCHAR'),
    ('ForkEvent', NULL, 'forkee.id', 'BIGINT'), ('ForkEvent', NULL, 'forkee.full_name', 'VARCHAR')
), holders AS (
    SELECT event_type, list, path, kind, unnest(CASE
        WHEN list IS NULL THEN [payload::JSON]
        WHEN json_type(payload, '$.' || list) = 'ARRAY' THEN (payload -> ('$.' || list))::JSON[]
    END) AS holder
    FROM staged_rows JOIN fields USING (event_type)
), cells AS (
    SELECT event_type, list, path, true AS present, CASE
        WHEN NOT ends_with(json_type(holder, '$.' || path), kind) THEN NULL
        WHEN kind = 'BIGINT' THEN try_cast(holder ->> ('$.' || path) AS BIGINT)::VARCHAR
        ELSE holder ->> ('$.' || path)
    END AS value
    FROM holders
    UNION ALL
    SELECT event_type, list, path, NULL, NULL FROM fields
)
SELECT
    event_type, concat_ws('.', list, path) AS field,
    count(present) AS row_count, count(value) AS filled_count, count(DISTINCT value) AS distinct_count
FROM cells GROUP BY ALL
