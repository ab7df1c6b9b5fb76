WITH
-- include: trip_terms
SELECT * EXCLUDE (file_month), count(*) AS copies, count(DISTINCT file_month) AS files,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM timed_rows
GROUP BY ALL
HAVING count(*) > 1
