WITH expected AS (
    SELECT
        'raw/' || replace(file_name[:11], '-', '/') || lpad(file_name[12:], 10, '0') AS lake_path,
        size_bytes AS source_bytes
    FROM source_files
    WHERE regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}-(\d|1\d|2[0-3])\.json\.gz')
)
SELECT
    lake_path,
    CASE WHEN source_bytes IS NULL THEN 'unexpected' ELSE 'size_mismatch' END AS fault,
    size_bytes AS lake_bytes,
    source_bytes
FROM lake_files LEFT JOIN expected USING (lake_path)
WHERE size_bytes IS DISTINCT FROM source_bytes
