WITH RECURSIVE links AS (
    SELECT forkee_id AS fork_id, first(repo_id ORDER BY created_at, repo_id) AS parent_id
    FROM payload_fields
    WHERE event_type = 'ForkEvent' AND forkee_id <> repo_id
    GROUP BY forkee_id
), rooted AS (
    SELECT fork_id, parent_id AS root_id, 1::BIGINT AS depth
    FROM links
    WHERE parent_id NOT IN (SELECT fork_id FROM links)
    UNION ALL
    SELECT links.fork_id, root_id, depth + 1 FROM links JOIN rooted ON parent_id = rooted.fork_id
)
SELECT fork_id, parent_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS network_size
FROM links LEFT JOIN rooted USING (fork_id)
