SELECT
    source_date,
    source_hour::INT AS source_hour,
    strftime(source_date, '%Y-%m-%d-') || source_hour || '.json.gz' AS file_name,
    strftime(source_date, 'raw/%Y/%m/%d/') || printf('%02d', source_hour) || '.json.gz' AS lake_path,
    strftime(source_date, '%Y%m%d') AS partition_id
FROM (SELECT source_date, unnest(range(24)) AS source_hour FROM (SELECT DISTINCT run_date - 1 AS source_date
    FROM run_requests))
