WITH growth AS (
    SELECT
        repo_name,
        count(*) FILTER (age BETWEEN 0 AND 6) AS recent_stars,
        count(*) FILTER (age BETWEEN 7 AND 13) AS previous_stars,
        recent_stars - previous_stars AS gain
    FROM (SELECT repo_name, (SELECT max(event_date) FROM staged_rows) - starred_on AS age FROM first_stars)
    GROUP BY repo_name
)
SELECT row_number() OVER (ORDER BY gain DESC, repo_name) AS place, * FROM growth WHERE gain > 0 QUALIFY place <= 100
