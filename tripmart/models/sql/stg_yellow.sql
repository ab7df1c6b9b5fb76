SELECT
-- include: yellow_columns
FROM yellow_tripdata
