SELECT
    source_date,
    count(DISTINCT source_hour) AS files,
    count(*) AS total_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict = 'good') AS good_lines,
    total_lines - blank_lines - good_lines AS bad_lines,
    bad_lines <= 100 AS within_budget,
    CASE WHEN within_budget THEN good_lines ELSE 0 END AS rows_loaded
FROM judged_lines
GROUP BY source_date
