-- Fragment: the stages of cleaning over yellow as published and green as last delivered.
green_in_force AS (
-- include: green_in_force
),
staged_rows AS (
    SELECT 'yellow' AS taxi_type, file_month,
-- include: yellow_columns
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month,
-- include: green_columns
    FROM green_in_force
),
-- include: cleaning_terms
