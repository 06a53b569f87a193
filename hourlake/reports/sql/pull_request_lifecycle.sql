WITH steps AS (
    SELECT *, CASE WHEN action <> 'closed' THEN 0 WHEN merged THEN 2 ELSE 1 END AS outcome
    FROM payload_fields
    WHERE event_type = 'PullRequestEvent' AND repo_id IS NOT NULL AND number IS NOT NULL
        AND action IN ('opened', 'reopened', 'closed')
), requests AS (
    SELECT
        repo_id,
        number,
        min(created_at) FILTER (action = 'opened') AS opened_at,
        ['open', 'closed', 'merged'][1 + first(outcome ORDER BY created_at DESC, outcome DESC)] AS state,
        CASE WHEN state <> 'open' THEN max(created_at) END AS closed_at
    FROM steps
    GROUP BY repo_id, number
), reviewed AS (
    SELECT repo_id, reviewed_number AS number, count(DISTINCT event_id) AS reviews, min(created_at) AS first_review_at
    FROM payload_fields
    WHERE event_type = 'PullRequestReviewEvent'
    GROUP BY repo_id, reviewed_number
)
SELECT
    requests.*, (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000 AS hours_to_close,
    coalesce(reviews, 0) AS reviews, first_review_at
FROM requests LEFT JOIN reviewed USING (repo_id, number)
WHERE opened_at IS NOT NULL
