WITH flags AS (
    SELECT 'yellow_tripdata' AS source_table, store_and_fwd_flag AS raw_text FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', store_and_fwd_flag FROM green_tripdata
    UNION ALL
    SELECT 'yellow_archive', store_and_fwd_flag FROM yellow_archive
)
SELECT source_table, raw_text,
-- include: flag_reading
    AS parsed,
    count(*) AS row_count
FROM flags
GROUP BY source_table, raw_text
