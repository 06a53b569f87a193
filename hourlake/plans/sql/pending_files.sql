SELECT source_date, source_hour, file_name, lake_path, size_bytes IS NOT NULL AS offered, size_bytes
FROM hourly_manifest LEFT JOIN source_files USING (file_name)
WHERE lake_path NOT IN (SELECT lake_path FROM lake_files)
