SELECT line_id, source_date, source_hour, line, verdict AS reason
FROM judged_lines
WHERE verdict NOT IN ('good', 'blank')
