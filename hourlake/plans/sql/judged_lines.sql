-- Every line with its verdict and, if it is good, its fields.
WITH objects AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, so those are looked for outside the strings.
    SELECT *, CASE
        WHEN json_valid(line) AND regexp_matches(line, '^[ \t]*\{')
            AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN line END AS doc
    FROM archive_lines
), typed AS (
    SELECT
        *,
        doc ->> '$.created_at' AS time_text,
        CASE WHEN regexp_full_match(
            time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
        ) THEN try_cast(time_text AS TIMESTAMPTZ) END AS created_at,
        list_bool_and([
            coalesce(json_type(doc, '$.' || part), 'NULL') IN ('NULL', 'OBJECT') AND (
                coalesce(json_type(doc, '$.' || part || '.id'), 'NULL') = 'NULL'
                OR json_type(doc, '$.' || part || '.id') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(doc ->> ('$.' || part || '.id') AS BIGINT) IS NOT NULL
            ) FOR part IN ['actor', 'repo', 'org']
        ]) AS structs_fit
    FROM objects
)
SELECT
    line_id, source_date, source_hour, line, doc,
    CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN structs_fit AND coalesce(json_type(doc, '$.public'), 'NULL') IN ('NULL', 'BOOLEAN')
            AND (time_text IS NULL OR created_at IS NOT NULL) THEN 'good'
        ELSE 'wrong_type'
    END AS verdict,
    doc ->> '$.id' AS id,
    doc ->> '$.type' AS type,
    try_cast(doc ->> '$.actor.id' AS BIGINT) AS actor_id,
    doc ->> '$.actor.login' AS actor_login,
    try_cast(doc ->> '$.repo.id' AS BIGINT) AS repo_id,
    doc ->> '$.repo.name' AS repo_name,
    doc ->> '$.org.login' AS org_login,
    nullif((doc -> '$.payload')::VARCHAR, 'null') AS payload,
    try_cast(doc ->> '$.public' AS BOOLEAN) AS public,
    created_at,
    timezone('UTC', created_at)::DATE AS event_date
FROM typed
