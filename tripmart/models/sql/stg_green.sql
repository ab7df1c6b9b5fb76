SELECT
-- include: green_columns
FROM green_tripdata
