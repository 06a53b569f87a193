-- Staged events with the payload fields that the reports read; a field of another JSON type is null.
SELECT
    *,
    CASE WHEN json_type(payload, '$.action') = 'VARCHAR' THEN payload ->> '$.action' END AS action,
    CASE WHEN json_type(payload, '$.pull_request.merged') = 'BOOLEAN'
        THEN (payload ->> '$.pull_request.merged') = 'true' END AS merged,
    CASE WHEN json_type(payload, '$.pull_request.base.repo.language') = 'VARCHAR'
        THEN payload ->> '$.pull_request.base.repo.language' END AS language,
    CASE WHEN json_type(payload, '$.commits') = 'ARRAY' THEN payload -> '$.commits[*]' END AS commits,
    CASE WHEN json_type(payload, '$.size') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.size' AS BIGINT) END AS size,
    CASE WHEN json_type(payload, '$.number') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.number' AS BIGINT) END AS number,
    CASE WHEN json_type(payload, '$.pull_request.number') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.pull_request.number' AS BIGINT) END AS reviewed_number,
    CASE WHEN json_type(payload, '$.issue.number') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.issue.number' AS BIGINT) END AS issue_number,
    CASE WHEN json_type(payload, '$.forkee.id') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.forkee.id' AS BIGINT) END AS forkee_id
FROM staged_rows
