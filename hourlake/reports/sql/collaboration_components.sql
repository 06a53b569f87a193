WITH RECURSIVE pairs AS (
    SELECT DISTINCT actor_login, repo_id
    FROM staged_rows
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND NOT ends_with(actor_login, '[bot]')
        AND repo_id IS NOT NULL
), spread (repo_id, component) AS (
    SELECT repo_id, min(actor_login) FROM pairs GROUP BY repo_id
    UNION
    SELECT there.repo_id, min(component)
    FROM spread JOIN pairs AS here USING (repo_id) JOIN pairs AS there ON here.actor_login = there.actor_login
    GROUP BY there.repo_id
), labelled AS (
    SELECT * FROM pairs JOIN (SELECT repo_id, min(component) AS component FROM spread GROUP BY repo_id) USING (repo_id)
), sizes AS (
    SELECT component, count(DISTINCT actor_login) AS component_actors, count(DISTINCT repo_id) AS component_repos
    FROM labelled
    GROUP BY component
)
SELECT DISTINCT actor_login, component, component_actors, component_repos FROM labelled JOIN sizes USING (component)
