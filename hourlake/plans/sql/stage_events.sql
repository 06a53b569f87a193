SELECT * EXCLUDE (source_date, payload) FROM staged_rows
