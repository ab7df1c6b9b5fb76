WITH newest AS (
    SELECT max(file_month)
    FROM (SELECT file_month FROM yellow_tripdata UNION SELECT file_month FROM green_tripdata)
),
earlier_yellow AS (FROM yellow_tripdata WHERE file_month < (FROM newest)),
earlier_green AS (FROM green_tripdata WHERE file_month < (FROM newest))
SELECT 1 AS refresh_no, *
FROM (
    WITH yellow_tripdata AS (FROM earlier_yellow), green_tripdata AS (FROM earlier_green)
-- include: table_totals
)
UNION ALL
SELECT 2, *
FROM (
-- include: table_totals
)
