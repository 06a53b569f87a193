-- The events of each UTC hour that has any.
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, count(*) AS events FROM staged_rows GROUP BY ALL
