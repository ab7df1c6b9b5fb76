WITH whole_feed AS (
    SELECT * REPLACE ('current' AS file_month) FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT * REPLACE ('archive' AS file_month) FROM (
-- include: converted_archive
    )
),
staged_rows AS (
    SELECT 'yellow' AS taxi_type, file_month,
-- include: yellow_columns
    FROM whole_feed
),
-- include: cleaning_terms
, traced AS (
    SELECT * EXCLUDE (file_month), bool_or(file_month = 'current') AS was_there
    FROM valid_rows
    WHERE pu_location_id IN (SELECT location_key FROM locations)
        AND do_location_id IN (SELECT location_key FROM locations)
    GROUP BY ALL
)
SELECT year(pu_timestamp)::INT AS revenue_year, month(pu_timestamp)::INT AS revenue_month,
    count(*) AS trips, count(*) FILTER (NOT was_there) AS added_trips, sum(total_amount) AS revenue
FROM traced
GROUP BY ALL
