WITH counts AS (
    SELECT event_type, count(*) AS x FROM staged_rows WHERE actor_login IS NOT NULL GROUP BY event_type, actor_login
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY x) AS i FROM counts),
summed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY event_type) AS n,
        sum(x) OVER (PARTITION BY event_type) AS total,
        sum(x) OVER (PARTITION BY event_type ORDER BY i DESC) - x AS busier
    FROM numbered
)
SELECT
    event_type,
    n AS actors,
    total::BIGINT AS events,
    sum((2 * i - n - 1) * x) / (n * total) AS gini,
    sum(x) FILTER (i > n - ceil(n / 100)) / total AS top_percent_share,
    count(*) FILTER (2 * busier < total) AS actors_for_half
FROM summed
GROUP BY event_type, n, total
