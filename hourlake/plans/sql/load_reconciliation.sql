WITH expected AS (SELECT source_date, id FROM judged_lines WHERE verdict = 'good'),
stored AS (SELECT source_date, id FROM raw_events),
missing AS (SELECT * FROM expected EXCEPT ALL SELECT * FROM stored),
extra AS (SELECT * FROM stored EXCEPT ALL SELECT * FROM expected)
SELECT
    *,
    CASE WHEN missing_rows + extra_rows = 0 THEN 'match' WHEN stored_rows = 0 THEN 'not_loaded' ELSE 'differs'
        END AS status
FROM (
    SELECT
        source_date,
        (SELECT count(*) FROM expected WHERE source_date = days.source_date) AS expected_rows,
        (SELECT count(*) FROM stored WHERE source_date = days.source_date) AS stored_rows,
        (SELECT count(*) FROM missing WHERE source_date = days.source_date) AS missing_rows,
        (SELECT count(*) FROM extra WHERE source_date = days.source_date) AS extra_rows
    FROM (SELECT DISTINCT source_date FROM archive_lines) AS days
)
