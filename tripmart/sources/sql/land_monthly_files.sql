WITH feeds AS (
    SELECT 'yellow_tripdata' AS feed, file_month FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', file_month FROM green_tripdata
),
landed AS (
    SELECT 'raw/' || feed || '/' || replace(file_month, '-', '/') AS object_key, count(*) AS n
    FROM feeds
    GROUP BY ALL
),
awaited AS (
    SELECT 'raw/' || feed || '/2024/' || unnest(['01', '02', '03', '04']) AS object_key
    FROM (VALUES ('yellow_tripdata'), ('green_tripdata')) names (feed)
)
SELECT object_key, awaited.object_key IS NOT NULL AS expected, coalesce(n, 0) AS row_count
FROM landed
FULL JOIN awaited USING (object_key)
