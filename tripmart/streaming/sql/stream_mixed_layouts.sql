WITH whole_feed AS (
    FROM yellow_tripdata
    UNION ALL BY NAME
    FROM (
-- include: converted_archive
    )
)
SELECT * EXCLUDE (raw_text) REPLACE (
-- include: flag_reading
    AS store_and_fwd_flag
)
FROM (SELECT *, store_and_fwd_flag AS raw_text FROM whole_feed)
