-- The fact but for `trip_key`, since any trip may get any number.
WITH
-- include: trip_terms
, coded AS (
    SELECT *,
        if(taxi_type = 'green', 1, 2)::BIGINT AS taxi_type_key,
        dense_rank() OVER (ORDER BY vendor_id) AS vendor_key,
        dense_rank() OVER (ORDER BY ratecode_id) AS ratecode_key,
        dense_rank() OVER (ORDER BY payment_type) AS payment_key,
        if(trip_type IS NULL, NULL, dense_rank() OVER (ORDER BY trip_type NULLS LAST))
            AS trip_type_key,
        (SELECT place FROM date_keys WHERE date_ts = pu_timestamp::DATE) AS pickup_date_key,
        (SELECT place FROM date_keys WHERE date_ts = do_timestamp::DATE) AS dropoff_date_key,
        (SELECT place FROM time_keys WHERE time_ts = strftime(pu_timestamp, '%H:%M:%S.%f'))
            AS pickup_time_key,
        (SELECT place FROM time_keys WHERE time_ts = strftime(do_timestamp, '%H:%M:%S.%f'))
            AS dropoff_time_key
    FROM valid_trips
)
SELECT *
    EXCLUDE (taxi_type, vendor_id, ratecode_id, payment_type, trip_type, pu_timestamp, do_timestamp)
    RENAME (pu_location_id AS pickup_location_key, do_location_id AS dropoff_location_key)
FROM coded
WHERE pu_location_id IN (SELECT location_key FROM locations)
    AND do_location_id IN (SELECT location_key FROM locations)
