WITH hours AS (
    SELECT source_date, CASE
        WHEN lake_path IN (SELECT lake_path FROM lake_files) THEN 'existing'
        WHEN file_name IN (SELECT file_name FROM source_files) THEN 'new'
        ELSE 'missing' END AS state
    FROM hourly_manifest
)
SELECT
    source_date,
    count(*) FILTER (state = 'existing') AS files_existing,
    count(*) FILTER (state = 'new') AS files_new,
    count(*) FILTER (state = 'missing') AS files_missing,
    24 - files_missing AS files_available,
    files_missing < 24 AS ok
FROM hours
GROUP BY source_date
