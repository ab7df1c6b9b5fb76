SELECT * EXCLUDE (raw_text, congestion_surcharge) REPLACE (
-- include: flag_reading
    AS store_and_fwd_flag
)
FROM (SELECT *, store_and_fwd_flag AS raw_text FROM green_tripdata)
