-- Fragment: the staged rows of both feeds, each with its feed and file.
SELECT 'yellow' AS taxi_type, file_month,
-- include: yellow_columns
FROM yellow_tripdata
UNION ALL
SELECT 'green', file_month,
-- include: green_columns
FROM green_tripdata
