-- Fragment: the stages of cleaning, given `staged_rows`.
timed_rows AS (
    SELECT *,
        epoch(date_trunc('second', do_timestamp))::BIGINT
            - epoch(date_trunc('second', pu_timestamp))::BIGINT AS trip_duration_seconds
    FROM staged_rows
),
judged_rows AS (
    SELECT *, concat_ws(',',
        if(airport_fee < 0, 'airport_fee', NULL),
        if(congestion_surcharge < 0, 'congestion_surcharge', NULL),
        if(fare_amount > 0, NULL, 'fare_amount'),
        if(improvement_surcharge >= 0, NULL, 'improvement_surcharge'),
        if(misc_charges >= 0, NULL, 'misc_charges'),
        if(mta_tax >= 0, NULL, 'mta_tax'),
        if(passenger_count > 0, NULL, 'passenger_count'),
        if(payment_type BETWEEN 1 AND 6, NULL, 'payment_type'),
        if(ratecode_id BETWEEN 1 AND 6, NULL, 'ratecode_id'),
        if(tip_amount >= 0, NULL, 'tip_amount'),
        if(tolls_amount >= 0, NULL, 'tolls_amount'),
        if(total_amount > 0, NULL, 'total_amount'),
        if(trip_distance_in_miles > 0, NULL, 'trip_distance_in_miles'),
        if(trip_duration_seconds > 0, NULL, 'trip_duration_seconds'),
        if(vendor_id BETWEEN 1 AND 2, NULL, 'vendor_id')
    ) AS failed_rules
    FROM timed_rows
),
valid_rows AS (SELECT * EXCLUDE (failed_rules) FROM judged_rows WHERE failed_rules = ''),
distinct_trips AS (SELECT DISTINCT * EXCLUDE (file_month) FROM timed_rows),
valid_trips AS (SELECT DISTINCT * EXCLUDE (file_month) FROM valid_rows),
locations AS (
-- include: dim_location
),
fact_trips AS (
    SELECT valid_trips.*,
        pu_timestamp::DATE AS pickup_date,
        strftime(pu_timestamp, '%Y-%m') AS pickup_month,
        year(pu_timestamp)::INT AS revenue_year,
        month(pu_timestamp)::INT AS revenue_month,
        hour(pu_timestamp)::INT AS hour_of_day,
        pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
        dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
    FROM valid_trips
    JOIN locations pickup ON pickup.location_key = pu_location_id
    JOIN locations dropoff ON dropoff.location_key = do_location_id
),
trip_ends AS (
    SELECT file_month, instant::DATE AS date_ts, strftime(instant, '%H:%M:%S.%f') AS time_ts
    FROM (SELECT file_month, unnest([pu_timestamp, do_timestamp]) AS instant FROM valid_rows)
),
date_keys AS (SELECT DISTINCT date_ts, dense_rank() OVER (ORDER BY date_ts) AS place FROM trip_ends),
time_keys AS (SELECT DISTINCT time_ts, dense_rank() OVER (ORDER BY time_ts) AS place FROM trip_ends)
