WITH entries AS (
    SELECT event_type, event_date, type_events, entry.key AS payload_key, entry.type AS json_kind
    FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS type_events FROM staged_rows),
        json_each(payload) AS entry
    WHERE json_type(payload) = 'OBJECT'
)
SELECT
    event_type,
    payload_key,
    CASE
        WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_kind)
    END AS value_kind,
    count(*) AS events,
    100::DOUBLE * count(*) / any_value(type_events) AS pct_of_type,
    min(event_date) AS first_date,
    max(event_date) AS last_date
FROM entries
GROUP BY ALL
